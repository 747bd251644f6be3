SELECT id, patient_id, vital_type, value, unit, recorded_at, ingested_at,
       CAST(timezone('UTC', recorded_at) AS DATE) AS recorded_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id, vital_type, recorded_at, value ORDER BY id) AS rn
  FROM vital_signs
  WHERE patient_id IN (SELECT patient_id FROM patients)
    AND vital_type IN ('heart_rate', 'spo2', 'blood_pressure_sys', 'blood_pressure_dia', 'temperature', 'resp_rate')
    AND isfinite(value)
) WHERE rn = 1
