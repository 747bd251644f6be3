WITH r AS (
  SELECT *, CASE vital_type
      WHEN 'heart_rate' THEN round(least(200.0, greatest(30.0, value)), 1)
      WHEN 'spo2' THEN round(least(100.0, greatest(70.0, value)), 1)
      WHEN 'blood_pressure_sys' THEN round(least(250.0, greatest(60.0, value)), 1)
      WHEN 'blood_pressure_dia' THEN round(least(150.0, greatest(40.0, value)), 1)
      WHEN 'temperature' THEN round(least(42.0, greatest(34.0, value)), 1)
      WHEN 'resp_rate' THEN round(least(45.0, greatest(5.0, value)), 1)
      ELSE value END AS c
  FROM vital_signs
)
SELECT id, vital_type, value, CASE WHEN value IS NULL THEN NULL ELSE c END AS clamped,
       (CASE WHEN value IS NULL THEN NULL ELSE c END) IS DISTINCT FROM value AS changed
FROM r
