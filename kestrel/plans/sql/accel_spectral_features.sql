-- Direct DFT of x, y and z over each recording's complete samples, with the recording's class.
WITH s AS (SELECT DISTINCT recording_id, sample_no, x, y, z, class FROM accel_samples
           WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL),
o AS (
  SELECT recording_id, x, y, z, class,
         row_number() OVER (PARTITION BY recording_id ORDER BY sample_no) - 1 AS n,
         count(*) OVER (PARTITION BY recording_id) AS big_n
  FROM s
),
f AS (SELECT recording_id, unnest(range(max(big_n))) AS k FROM o GROUP BY recording_id)
SELECT o.recording_id, CAST(f.k AS INTEGER) AS k,
       sum(o.x * cos(2 * pi() * f.k * o.n / o.big_n)) AS xa, sum(o.x * sin(2 * pi() * f.k * o.n / o.big_n)) AS xb,
       sum(o.y * cos(2 * pi() * f.k * o.n / o.big_n)) AS ya, sum(o.y * sin(2 * pi() * f.k * o.n / o.big_n)) AS yb,
       sum(o.z * cos(2 * pi() * f.k * o.n / o.big_n)) AS za, sum(o.z * sin(2 * pi() * f.k * o.n / o.big_n)) AS zb,
       any_value(o.class) AS label
FROM o JOIN f ON o.recording_id = f.recording_id
GROUP BY o.recording_id, f.k
