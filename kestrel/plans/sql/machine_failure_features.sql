-- Each vibration recording with the range of every measure over its machine's readings of the 24 hours before.
WITH r AS (SELECT DISTINCT reading_id, machine_id, ts, temperature, voltage, flowrate, frequency, hardness, speed
           FROM washer_readings)
SELECT v.recording_id, v.machine_id, v.healthy, CAST(count(r.reading_id) AS BIGINT) AS n_readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       min(voltage) AS min_voltage, max(voltage) AS max_voltage,
       min(flowrate) AS min_flowrate, max(flowrate) AS max_flowrate,
       min(frequency) AS min_frequency, max(frequency) AS max_frequency,
       min(hardness) AS min_hardness, max(hardness) AS max_hardness,
       min(speed) AS min_speed, max(speed) AS max_speed
FROM vibration_recordings v
LEFT JOIN r ON r.machine_id = v.machine_id
           AND r.ts * 1000 > epoch_us(v.recorded_at) - 86400000000 AND r.ts * 1000 <= epoch_us(v.recorded_at)
GROUP BY v.recording_id, v.machine_id, v.healthy
