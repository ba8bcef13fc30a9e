-- First and last measurement time and reading count per machine.
SELECT machine_id, CAST(count(*) AS BIGINT) AS n, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT reading_id, machine_id, ts FROM washer_readings) r
GROUP BY machine_id
