-- Distinct readings with 2024-02-01 00:00 < ts <= 01:00 UTC, in time order.
SELECT DISTINCT * FROM washer_readings
WHERE ts > 1706745600000 AND ts <= 1706749200000
ORDER BY ts, reading_id
