-- Clean readings: distinct, with a machine, some measure, and arrival not before measurement.
SELECT DISTINCT * FROM washer_readings
WHERE machine_id IS NOT NULL AND (temperature IS NOT NULL OR hardness IS NOT NULL OR flowrate IS NOT NULL OR voltage IS NOT NULL OR frequency IS NOT NULL OR speed IS NOT NULL) AND epoch_us(received_at) / 1000.0 >= ts
