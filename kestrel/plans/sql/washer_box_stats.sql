-- Interpolated quartiles, 1.5 IQR fences, whiskers and outlier count per measure.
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
q AS (SELECT measure, CAST(count(*) AS BIGINT) AS n, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM v GROUP BY measure),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.measure, f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence,
       min(CASE WHEN v.value >= f.lower_fence AND v.value <= f.upper_fence THEN v.value END) AS lower_whisker,
       max(CASE WHEN v.value >= f.lower_fence AND v.value <= f.upper_fence THEN v.value END) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v.value < f.lower_fence OR v.value > f.upper_fence) AS BIGINT) AS n_outliers
FROM f JOIN v ON v.measure = f.measure
GROUP BY f.measure, f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence
