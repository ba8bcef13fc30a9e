-- Per machine, distinct readings, readings arriving more than one hour after measurement, and their share.
WITH r AS (SELECT DISTINCT reading_id, machine_id, ts, epoch_us(received_at) / 1000.0 - ts AS delay
           FROM washer_readings)
SELECT machine_id, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE delay > 3600000) AS BIGINT) AS n_late,
       max(delay) AS max_delay_ms,
       count(*) FILTER (WHERE delay > 3600000) / count(*) AS late_share
FROM r GROUP BY machine_id
