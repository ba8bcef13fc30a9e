-- Per-machine forward window (current and next 10 readings) min/max; complete rows only.
WITH r AS (SELECT DISTINCT reading_id, machine_id, ts, temperature, voltage, flowrate, frequency, hardness, speed FROM washer_readings WHERE machine_id IS NOT NULL),
f AS (
  SELECT reading_id, machine_id, ts,
         min(temperature) OVER w AS min_temperature,
         max(temperature) OVER w AS max_temperature,
         min(voltage) OVER w AS min_voltage,
         max(voltage) OVER w AS max_voltage,
         min(flowrate) OVER w AS min_flowrate,
         max(flowrate) OVER w AS max_flowrate,
         min(frequency) OVER w AS min_frequency,
         max(frequency) OVER w AS max_frequency,
         min(hardness) OVER w AS min_hardness,
         max(hardness) OVER w AS max_hardness,
         min(speed) OVER w AS min_speed,
         max(speed) OVER w AS max_speed
  FROM r
  WINDOW w AS (PARTITION BY machine_id ORDER BY ts, reading_id ROWS BETWEEN CURRENT ROW AND 10 FOLLOWING)
)
SELECT reading_id, machine_id, ts, min_temperature, max_temperature, min_voltage, max_voltage, min_flowrate, max_flowrate, min_frequency, max_frequency, min_hardness, max_hardness, min_speed, max_speed
FROM f WHERE min_temperature IS NOT NULL AND max_temperature IS NOT NULL AND min_voltage IS NOT NULL AND max_voltage IS NOT NULL AND min_flowrate IS NOT NULL AND max_flowrate IS NOT NULL AND min_frequency IS NOT NULL AND max_frequency IS NOT NULL AND min_hardness IS NOT NULL AND max_hardness IS NOT NULL AND min_speed IS NOT NULL AND max_speed IS NOT NULL
