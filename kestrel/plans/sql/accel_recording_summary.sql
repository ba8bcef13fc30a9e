-- Per recording: rows delivered, distinct samples, repeated rows, null share per axis over distinct samples, class.
WITH raw AS (SELECT recording_id, count(*) AS n_rows FROM accel_samples GROUP BY recording_id),
d AS (SELECT DISTINCT recording_id, sample_no, x, y, z, class FROM accel_samples),
s AS (SELECT recording_id, count(*) AS n_samples,
             avg(CASE WHEN x IS NULL THEN 1.0 ELSE 0.0 END) AS null_share_x,
             avg(CASE WHEN y IS NULL THEN 1.0 ELSE 0.0 END) AS null_share_y,
             avg(CASE WHEN z IS NULL THEN 1.0 ELSE 0.0 END) AS null_share_z,
             max(class) AS class
      FROM d GROUP BY recording_id)
SELECT raw.recording_id, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_samples AS BIGINT) AS n_samples,
       CAST(n_rows - n_samples AS BIGINT) AS n_repeated, null_share_x, null_share_y, null_share_z, class
FROM raw JOIN s ON raw.recording_id = s.recording_id
