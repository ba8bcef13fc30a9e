-- Complete temperature, hardness and flow-rate triples sampled by a seeded MD5 hash (fraction 0.1).
SELECT DISTINCT reading_id, temperature, hardness, flowrate FROM washer_readings
WHERE temperature IS NOT NULL AND hardness IS NOT NULL AND flowrate IS NOT NULL AND ('0x' || substr(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.1
