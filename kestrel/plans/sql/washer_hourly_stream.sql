-- Per machine, UTC hour and measure, figures of the distinct readings that hold a value.
WITH r AS (SELECT DISTINCT reading_id, machine_id, ts - ts % 3600000 AS hour_start,
                  temperature, hardness, flowrate, voltage, frequency, speed
           FROM washer_readings WHERE machine_id IS NOT NULL),
     m AS (UNPIVOT r ON temperature, hardness, flowrate, voltage, frequency, speed INTO NAME measure VALUE v)
SELECT machine_id, hour_start, measure, CAST(count(*) AS BIGINT) AS n, min(v) AS min, avg(v) AS mean, max(v) AS max
FROM m GROUP BY machine_id, hour_start, measure
