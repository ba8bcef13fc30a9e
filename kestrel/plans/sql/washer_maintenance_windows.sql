-- Per machine, consecutive readings of both tables that are more than one day apart.
WITH r AS (SELECT machine_id, ts FROM washer_readings UNION SELECT machine_id, ts FROM site_readings),
     g AS (SELECT machine_id, lag(ts) OVER (PARTITION BY machine_id ORDER BY ts) AS gap_start, ts AS gap_end
           FROM r WHERE machine_id IS NOT NULL)
SELECT machine_id, gap_start, gap_end, gap_end - gap_start AS length_ms
FROM g WHERE gap_end - gap_start > 86400000
