-- Moments of each measure over all distinct readings.

WITH r AS (SELECT DISTINCT * FROM washer_readings),
v AS (
  SELECT 'temperature' AS measure, temperature AS value FROM r
  UNION ALL
  SELECT 'hardness' AS measure, hardness AS value FROM r
  UNION ALL
  SELECT 'flowrate' AS measure, flowrate AS value FROM r
  UNION ALL
  SELECT 'voltage' AS measure, voltage AS value FROM r
  UNION ALL
  SELECT 'frequency' AS measure, frequency AS value FROM r
  UNION ALL
  SELECT 'speed' AS measure, speed AS value FROM r
),
m AS (
  SELECT measure, count(value) AS n, min(value) AS mn, avg(value) AS mean,
         max(value) AS mx, stddev_pop(value) AS sd
  FROM v GROUP BY measure
)
SELECT m.measure, CAST(m.n AS BIGINT) AS n, m.mn AS min, m.mean, m.mx AS max, m.sd AS stddev,
       CASE WHEN m.mn < m.mx THEN avg(power((v.value - m.mean) / m.sd, 3)) END AS skewness,
       CASE WHEN m.mn < m.mx THEN avg(power((v.value - m.mean) / m.sd, 4)) END AS kurtosis
FROM m JOIN v ON v.measure = m.measure
GROUP BY m.measure, m.n, m.mn, m.mean, m.mx, m.sd
