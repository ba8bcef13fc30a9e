-- Readings sampled by a seeded MD5 hash of their id (fraction 0.1), with temperature, in time order.
SELECT DISTINCT reading_id, ts, temperature FROM washer_readings
WHERE temperature IS NOT NULL AND ('0x' || substr(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.1
ORDER BY ts, reading_id
