-- Per machine, measure and Monday-start UTC week of ts: count, mean and population deviation.
WITH r AS (SELECT *, DATE '1970-01-01' + CAST(floor((floor(ts / 86400000) + 3) / 7) * 7 - 3 AS INTEGER) AS week_start
           FROM (SELECT DISTINCT * FROM washer_readings WHERE machine_id IS NOT NULL) d),
v AS (
  SELECT machine_id, week_start, 'temperature' AS measure, temperature AS value FROM r WHERE temperature IS NOT NULL
  UNION ALL
  SELECT machine_id, week_start, 'hardness' AS measure, hardness AS value FROM r WHERE hardness IS NOT NULL
  UNION ALL
  SELECT machine_id, week_start, 'flowrate' AS measure, flowrate AS value FROM r WHERE flowrate IS NOT NULL
  UNION ALL
  SELECT machine_id, week_start, 'voltage' AS measure, voltage AS value FROM r WHERE voltage IS NOT NULL
  UNION ALL
  SELECT machine_id, week_start, 'frequency' AS measure, frequency AS value FROM r WHERE frequency IS NOT NULL
  UNION ALL
  SELECT machine_id, week_start, 'speed' AS measure, speed AS value FROM r WHERE speed IS NOT NULL
)
SELECT machine_id, measure, week_start, CAST(count(*) AS BIGINT) AS n, avg(value) AS mean, stddev_pop(value) AS stddev
FROM v GROUP BY machine_id, measure, week_start
