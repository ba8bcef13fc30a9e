-- Energy per machine and UTC day: each reading's mean power over the time since the machine's last reading, cut at midnights.
WITH r AS (SELECT DISTINCT reading_id, machine_id, ts, power_w FROM site_readings WHERE machine_id IS NOT NULL),
     s AS (SELECT machine_id, ts, power_w, lag(ts) OVER (PARTITION BY machine_id ORDER BY ts, reading_id) AS start FROM r),
     p AS (SELECT machine_id, power_w, start, ts, unnest(range(start // 86400000, ts // 86400000 + 1)) AS day FROM s WHERE start < ts),
     m AS (SELECT machine_id, power_w, day, least(ts, (day + 1) * 86400000) - greatest(start, day * 86400000) AS ms FROM p)
SELECT machine_id, day * 86400000 AS day_start, coalesce(sum(power_w * ms / 3.6e9), 0) AS energy_kwh,
       CAST(coalesce(sum(ms) FILTER (WHERE power_w IS NOT NULL), 0) AS BIGINT) AS metered_ms,
       CAST(coalesce(sum(ms) FILTER (WHERE power_w IS NULL), 0) AS BIGINT) AS unmetered_ms
FROM m WHERE ms > 0 GROUP BY machine_id, day
