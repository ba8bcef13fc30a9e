-- Direct (quadratic) DFT of each recording's non-null axis values in sample order.
WITH s AS (SELECT DISTINCT recording_id, sample_no, x, y, z FROM accel_samples),
l AS (
  SELECT recording_id, 'x' AS axis, sample_no, x AS v FROM s WHERE x IS NOT NULL
  UNION ALL SELECT recording_id, 'y', sample_no, y FROM s WHERE y IS NOT NULL
  UNION ALL SELECT recording_id, 'z', sample_no, z FROM s WHERE z IS NOT NULL
),
o AS (
  SELECT recording_id, axis, v,
         row_number() OVER (PARTITION BY recording_id, axis ORDER BY sample_no) - 1 AS n,
         count(*) OVER (PARTITION BY recording_id, axis) AS big_n
  FROM l
),
f AS (SELECT recording_id, axis, unnest(range(max(big_n))) AS k FROM o GROUP BY recording_id, axis)
SELECT o.recording_id, o.axis, CAST(f.k AS INTEGER) AS k,
       sum(o.v * cos(2 * pi() * f.k * o.n / o.big_n)) AS a,
       sum(o.v * sin(2 * pi() * f.k * o.n / o.big_n)) AS b
FROM o JOIN f ON o.recording_id = f.recording_id AND o.axis = f.axis
GROUP BY o.recording_id, o.axis, f.k
