-- 0-based position of each distinct reading in (ts, reading_id) order.
SELECT reading_id, ts, CAST(row_number() OVER (ORDER BY ts, reading_id) - 1 AS BIGINT) AS row_index
FROM (SELECT DISTINCT reading_id, ts FROM washer_readings) r
