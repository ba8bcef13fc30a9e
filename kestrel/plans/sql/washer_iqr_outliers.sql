-- Readings strictly outside the 1.5 IQR fences of their measure.
WITH r AS (SELECT DISTINCT * FROM washer_readings),
v AS (
  SELECT reading_id, machine_id, ts, 'temperature' AS measure, temperature AS value FROM r WHERE temperature IS NOT NULL
  UNION ALL
  SELECT reading_id, machine_id, ts, 'hardness' AS measure, hardness AS value FROM r WHERE hardness IS NOT NULL
  UNION ALL
  SELECT reading_id, machine_id, ts, 'flowrate' AS measure, flowrate AS value FROM r WHERE flowrate IS NOT NULL
  UNION ALL
  SELECT reading_id, machine_id, ts, 'voltage' AS measure, voltage AS value FROM r WHERE voltage IS NOT NULL
  UNION ALL
  SELECT reading_id, machine_id, ts, 'frequency' AS measure, frequency AS value FROM r WHERE frequency IS NOT NULL
  UNION ALL
  SELECT reading_id, machine_id, ts, 'speed' AS measure, speed AS value FROM r WHERE speed IS NOT NULL
),
q AS (SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY measure),
f AS (SELECT measure, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT v.reading_id, v.measure, v.machine_id, v.ts, v.value, f.lower_fence, f.upper_fence
FROM v JOIN f ON v.measure = f.measure
WHERE v.value < f.lower_fence OR v.value > f.upper_fence
