-- Ten equal-width bins per measure between its min and max; last bin closed.
WITH r AS (SELECT DISTINCT * FROM washer_readings),
v AS (
  SELECT 'temperature' AS measure, temperature AS value FROM r WHERE temperature IS NOT NULL
  UNION ALL
  SELECT 'hardness' AS measure, hardness AS value FROM r WHERE hardness IS NOT NULL
  UNION ALL
  SELECT 'flowrate' AS measure, flowrate AS value FROM r WHERE flowrate IS NOT NULL
  UNION ALL
  SELECT 'voltage' AS measure, voltage AS value FROM r WHERE voltage IS NOT NULL
  UNION ALL
  SELECT 'frequency' AS measure, frequency AS value FROM r WHERE frequency IS NOT NULL
  UNION ALL
  SELECT 'speed' AS measure, speed AS value FROM r WHERE speed IS NOT NULL
),
b0 AS (SELECT measure, min(value) AS lo, max(value) AS hi FROM v GROUP BY measure),
b AS (SELECT measure,
             CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM b0),
g AS (SELECT measure, lo, (hi - lo) / 10.0 AS w, bin FROM b CROSS JOIN range(10) t(bin)),
c AS (SELECT v.measure, least(CAST(floor((v.value - b.lo) / ((b.hi - b.lo) / 10.0)) AS BIGINT), 9) AS bin,
             count(*) AS cnt
      FROM v JOIN b ON v.measure = b.measure GROUP BY ALL)
SELECT g.measure, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * g.w AS lower, g.lo + (g.bin + 1) * g.w AS upper,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g.measure = c.measure AND g.bin = c.bin
