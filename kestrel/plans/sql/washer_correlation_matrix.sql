-- Population covariance and Pearson correlation of every ordered pair of measures.
WITH r AS (SELECT DISTINCT * FROM washer_readings)
  SELECT 'temperature' AS col_a, 'temperature' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(temperature, temperature) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(temperature) < max(temperature) AND min(temperature) < max(temperature)
              THEN covar_pop(temperature, temperature) / (stddev_pop(temperature) * stddev_pop(temperature)) END AS correlation
  FROM r WHERE temperature IS NOT NULL AND temperature IS NOT NULL
UNION ALL
  SELECT 'temperature' AS col_a, 'hardness' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(temperature, hardness) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(temperature) < max(temperature) AND min(hardness) < max(hardness)
              THEN covar_pop(temperature, hardness) / (stddev_pop(temperature) * stddev_pop(hardness)) END AS correlation
  FROM r WHERE temperature IS NOT NULL AND hardness IS NOT NULL
UNION ALL
  SELECT 'temperature' AS col_a, 'flowrate' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(temperature, flowrate) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(temperature) < max(temperature) AND min(flowrate) < max(flowrate)
              THEN covar_pop(temperature, flowrate) / (stddev_pop(temperature) * stddev_pop(flowrate)) END AS correlation
  FROM r WHERE temperature IS NOT NULL AND flowrate IS NOT NULL
UNION ALL
  SELECT 'temperature' AS col_a, 'voltage' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(temperature, voltage) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(temperature) < max(temperature) AND min(voltage) < max(voltage)
              THEN covar_pop(temperature, voltage) / (stddev_pop(temperature) * stddev_pop(voltage)) END AS correlation
  FROM r WHERE temperature IS NOT NULL AND voltage IS NOT NULL
UNION ALL
  SELECT 'temperature' AS col_a, 'frequency' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(temperature, frequency) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(temperature) < max(temperature) AND min(frequency) < max(frequency)
              THEN covar_pop(temperature, frequency) / (stddev_pop(temperature) * stddev_pop(frequency)) END AS correlation
  FROM r WHERE temperature IS NOT NULL AND frequency IS NOT NULL
UNION ALL
  SELECT 'temperature' AS col_a, 'speed' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(temperature, speed) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(temperature) < max(temperature) AND min(speed) < max(speed)
              THEN covar_pop(temperature, speed) / (stddev_pop(temperature) * stddev_pop(speed)) END AS correlation
  FROM r WHERE temperature IS NOT NULL AND speed IS NOT NULL
UNION ALL
  SELECT 'hardness' AS col_a, 'temperature' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(hardness, temperature) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(hardness) < max(hardness) AND min(temperature) < max(temperature)
              THEN covar_pop(hardness, temperature) / (stddev_pop(hardness) * stddev_pop(temperature)) END AS correlation
  FROM r WHERE hardness IS NOT NULL AND temperature IS NOT NULL
UNION ALL
  SELECT 'hardness' AS col_a, 'hardness' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(hardness, hardness) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(hardness) < max(hardness) AND min(hardness) < max(hardness)
              THEN covar_pop(hardness, hardness) / (stddev_pop(hardness) * stddev_pop(hardness)) END AS correlation
  FROM r WHERE hardness IS NOT NULL AND hardness IS NOT NULL
UNION ALL
  SELECT 'hardness' AS col_a, 'flowrate' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(hardness, flowrate) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(hardness) < max(hardness) AND min(flowrate) < max(flowrate)
              THEN covar_pop(hardness, flowrate) / (stddev_pop(hardness) * stddev_pop(flowrate)) END AS correlation
  FROM r WHERE hardness IS NOT NULL AND flowrate IS NOT NULL
UNION ALL
  SELECT 'hardness' AS col_a, 'voltage' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(hardness, voltage) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(hardness) < max(hardness) AND min(voltage) < max(voltage)
              THEN covar_pop(hardness, voltage) / (stddev_pop(hardness) * stddev_pop(voltage)) END AS correlation
  FROM r WHERE hardness IS NOT NULL AND voltage IS NOT NULL
UNION ALL
  SELECT 'hardness' AS col_a, 'frequency' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(hardness, frequency) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(hardness) < max(hardness) AND min(frequency) < max(frequency)
              THEN covar_pop(hardness, frequency) / (stddev_pop(hardness) * stddev_pop(frequency)) END AS correlation
  FROM r WHERE hardness IS NOT NULL AND frequency IS NOT NULL
UNION ALL
  SELECT 'hardness' AS col_a, 'speed' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(hardness, speed) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(hardness) < max(hardness) AND min(speed) < max(speed)
              THEN covar_pop(hardness, speed) / (stddev_pop(hardness) * stddev_pop(speed)) END AS correlation
  FROM r WHERE hardness IS NOT NULL AND speed IS NOT NULL
UNION ALL
  SELECT 'flowrate' AS col_a, 'temperature' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(flowrate, temperature) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(flowrate) < max(flowrate) AND min(temperature) < max(temperature)
              THEN covar_pop(flowrate, temperature) / (stddev_pop(flowrate) * stddev_pop(temperature)) END AS correlation
  FROM r WHERE flowrate IS NOT NULL AND temperature IS NOT NULL
UNION ALL
  SELECT 'flowrate' AS col_a, 'hardness' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(flowrate, hardness) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(flowrate) < max(flowrate) AND min(hardness) < max(hardness)
              THEN covar_pop(flowrate, hardness) / (stddev_pop(flowrate) * stddev_pop(hardness)) END AS correlation
  FROM r WHERE flowrate IS NOT NULL AND hardness IS NOT NULL
UNION ALL
  SELECT 'flowrate' AS col_a, 'flowrate' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(flowrate, flowrate) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(flowrate) < max(flowrate) AND min(flowrate) < max(flowrate)
              THEN covar_pop(flowrate, flowrate) / (stddev_pop(flowrate) * stddev_pop(flowrate)) END AS correlation
  FROM r WHERE flowrate IS NOT NULL AND flowrate IS NOT NULL
UNION ALL
  SELECT 'flowrate' AS col_a, 'voltage' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(flowrate, voltage) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(flowrate) < max(flowrate) AND min(voltage) < max(voltage)
              THEN covar_pop(flowrate, voltage) / (stddev_pop(flowrate) * stddev_pop(voltage)) END AS correlation
  FROM r WHERE flowrate IS NOT NULL AND voltage IS NOT NULL
UNION ALL
  SELECT 'flowrate' AS col_a, 'frequency' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(flowrate, frequency) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(flowrate) < max(flowrate) AND min(frequency) < max(frequency)
              THEN covar_pop(flowrate, frequency) / (stddev_pop(flowrate) * stddev_pop(frequency)) END AS correlation
  FROM r WHERE flowrate IS NOT NULL AND frequency IS NOT NULL
UNION ALL
  SELECT 'flowrate' AS col_a, 'speed' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(flowrate, speed) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(flowrate) < max(flowrate) AND min(speed) < max(speed)
              THEN covar_pop(flowrate, speed) / (stddev_pop(flowrate) * stddev_pop(speed)) END AS correlation
  FROM r WHERE flowrate IS NOT NULL AND speed IS NOT NULL
UNION ALL
  SELECT 'voltage' AS col_a, 'temperature' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(voltage, temperature) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(voltage) < max(voltage) AND min(temperature) < max(temperature)
              THEN covar_pop(voltage, temperature) / (stddev_pop(voltage) * stddev_pop(temperature)) END AS correlation
  FROM r WHERE voltage IS NOT NULL AND temperature IS NOT NULL
UNION ALL
  SELECT 'voltage' AS col_a, 'hardness' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(voltage, hardness) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(voltage) < max(voltage) AND min(hardness) < max(hardness)
              THEN covar_pop(voltage, hardness) / (stddev_pop(voltage) * stddev_pop(hardness)) END AS correlation
  FROM r WHERE voltage IS NOT NULL AND hardness IS NOT NULL
UNION ALL
  SELECT 'voltage' AS col_a, 'flowrate' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(voltage, flowrate) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(voltage) < max(voltage) AND min(flowrate) < max(flowrate)
              THEN covar_pop(voltage, flowrate) / (stddev_pop(voltage) * stddev_pop(flowrate)) END AS correlation
  FROM r WHERE voltage IS NOT NULL AND flowrate IS NOT NULL
UNION ALL
  SELECT 'voltage' AS col_a, 'voltage' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(voltage, voltage) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(voltage) < max(voltage) AND min(voltage) < max(voltage)
              THEN covar_pop(voltage, voltage) / (stddev_pop(voltage) * stddev_pop(voltage)) END AS correlation
  FROM r WHERE voltage IS NOT NULL AND voltage IS NOT NULL
UNION ALL
  SELECT 'voltage' AS col_a, 'frequency' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(voltage, frequency) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(voltage) < max(voltage) AND min(frequency) < max(frequency)
              THEN covar_pop(voltage, frequency) / (stddev_pop(voltage) * stddev_pop(frequency)) END AS correlation
  FROM r WHERE voltage IS NOT NULL AND frequency IS NOT NULL
UNION ALL
  SELECT 'voltage' AS col_a, 'speed' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(voltage, speed) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(voltage) < max(voltage) AND min(speed) < max(speed)
              THEN covar_pop(voltage, speed) / (stddev_pop(voltage) * stddev_pop(speed)) END AS correlation
  FROM r WHERE voltage IS NOT NULL AND speed IS NOT NULL
UNION ALL
  SELECT 'frequency' AS col_a, 'temperature' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(frequency, temperature) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(frequency) < max(frequency) AND min(temperature) < max(temperature)
              THEN covar_pop(frequency, temperature) / (stddev_pop(frequency) * stddev_pop(temperature)) END AS correlation
  FROM r WHERE frequency IS NOT NULL AND temperature IS NOT NULL
UNION ALL
  SELECT 'frequency' AS col_a, 'hardness' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(frequency, hardness) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(frequency) < max(frequency) AND min(hardness) < max(hardness)
              THEN covar_pop(frequency, hardness) / (stddev_pop(frequency) * stddev_pop(hardness)) END AS correlation
  FROM r WHERE frequency IS NOT NULL AND hardness IS NOT NULL
UNION ALL
  SELECT 'frequency' AS col_a, 'flowrate' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(frequency, flowrate) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(frequency) < max(frequency) AND min(flowrate) < max(flowrate)
              THEN covar_pop(frequency, flowrate) / (stddev_pop(frequency) * stddev_pop(flowrate)) END AS correlation
  FROM r WHERE frequency IS NOT NULL AND flowrate IS NOT NULL
UNION ALL
  SELECT 'frequency' AS col_a, 'voltage' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(frequency, voltage) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(frequency) < max(frequency) AND min(voltage) < max(voltage)
              THEN covar_pop(frequency, voltage) / (stddev_pop(frequency) * stddev_pop(voltage)) END AS correlation
  FROM r WHERE frequency IS NOT NULL AND voltage IS NOT NULL
UNION ALL
  SELECT 'frequency' AS col_a, 'frequency' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(frequency, frequency) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(frequency) < max(frequency) AND min(frequency) < max(frequency)
              THEN covar_pop(frequency, frequency) / (stddev_pop(frequency) * stddev_pop(frequency)) END AS correlation
  FROM r WHERE frequency IS NOT NULL AND frequency IS NOT NULL
UNION ALL
  SELECT 'frequency' AS col_a, 'speed' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(frequency, speed) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(frequency) < max(frequency) AND min(speed) < max(speed)
              THEN covar_pop(frequency, speed) / (stddev_pop(frequency) * stddev_pop(speed)) END AS correlation
  FROM r WHERE frequency IS NOT NULL AND speed IS NOT NULL
UNION ALL
  SELECT 'speed' AS col_a, 'temperature' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(speed, temperature) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(speed) < max(speed) AND min(temperature) < max(temperature)
              THEN covar_pop(speed, temperature) / (stddev_pop(speed) * stddev_pop(temperature)) END AS correlation
  FROM r WHERE speed IS NOT NULL AND temperature IS NOT NULL
UNION ALL
  SELECT 'speed' AS col_a, 'hardness' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(speed, hardness) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(speed) < max(speed) AND min(hardness) < max(hardness)
              THEN covar_pop(speed, hardness) / (stddev_pop(speed) * stddev_pop(hardness)) END AS correlation
  FROM r WHERE speed IS NOT NULL AND hardness IS NOT NULL
UNION ALL
  SELECT 'speed' AS col_a, 'flowrate' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(speed, flowrate) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(speed) < max(speed) AND min(flowrate) < max(flowrate)
              THEN covar_pop(speed, flowrate) / (stddev_pop(speed) * stddev_pop(flowrate)) END AS correlation
  FROM r WHERE speed IS NOT NULL AND flowrate IS NOT NULL
UNION ALL
  SELECT 'speed' AS col_a, 'voltage' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(speed, voltage) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(speed) < max(speed) AND min(voltage) < max(voltage)
              THEN covar_pop(speed, voltage) / (stddev_pop(speed) * stddev_pop(voltage)) END AS correlation
  FROM r WHERE speed IS NOT NULL AND voltage IS NOT NULL
UNION ALL
  SELECT 'speed' AS col_a, 'frequency' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(speed, frequency) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(speed) < max(speed) AND min(frequency) < max(frequency)
              THEN covar_pop(speed, frequency) / (stddev_pop(speed) * stddev_pop(frequency)) END AS correlation
  FROM r WHERE speed IS NOT NULL AND frequency IS NOT NULL
UNION ALL
  SELECT 'speed' AS col_a, 'speed' AS col_b, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) > 0 THEN covar_pop(speed, speed) END AS covariance,
         CASE WHEN count(*) >= 2 AND min(speed) < max(speed) AND min(speed) < max(speed)
              THEN covar_pop(speed, speed) / (stddev_pop(speed) * stddev_pop(speed)) END AS correlation
  FROM r WHERE speed IS NOT NULL AND speed IS NOT NULL
