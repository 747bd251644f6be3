SELECT patient_id, CAST(row_number() OVER (PARTITION BY patient_id ORDER BY recorded_at DESC, id DESC) AS BIGINT) AS position,
       id, vital_type, value, unit, recorded_at
FROM vital_signs
