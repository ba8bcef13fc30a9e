-- Real part of the three-point DFT across the axes of each complete sample.
SELECT recording_id, sample_no, x + y + z AS a0, x - (y + z) / 2 AS a1, x - (y + z) / 2 AS a2
FROM vibration_samples
WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
