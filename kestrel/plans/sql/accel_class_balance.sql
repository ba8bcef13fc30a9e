-- Labelled samples per class over distinct (recording_id, sample_no); the null group counts 0.
SELECT class, CAST(count(class) AS BIGINT) AS n
FROM (SELECT DISTINCT recording_id, sample_no, class FROM accel_samples) s
GROUP BY class
