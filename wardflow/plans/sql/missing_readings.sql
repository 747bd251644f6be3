WITH reg AS (
  SELECT * FROM vital_signs WHERE patient_id IN (SELECT patient_id FROM patients)
), span AS (
  SELECT patient_id, min(recorded_at) AS f, max(recorded_at) AS l FROM reg GROUP BY patient_id
), slots AS (
  SELECT patient_id, unnest(generate_series(f, l, INTERVAL 5 MINUTE)) AS slot_time FROM span
)
SELECT s.patient_id, v.vital_type, s.slot_time
FROM slots s
CROSS JOIN (VALUES ('heart_rate'), ('spo2'), ('blood_pressure_sys'), ('blood_pressure_dia'), ('temperature'), ('resp_rate')) v(vital_type)
WHERE NOT EXISTS (SELECT 1 FROM reg r WHERE r.patient_id = s.patient_id AND r.vital_type = v.vital_type AND r.recorded_at = s.slot_time)
