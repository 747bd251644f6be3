SELECT patient_id, name, age, gender, ward, coalesce(admitted_at, TIMESTAMPTZ '2025-06-09 00:00:00+00') AS admitted_at
FROM patients
WHERE length(patient_id) <= 20 AND name IS NOT NULL AND length(name) <= 100
  AND age IS NOT NULL AND age > 0 AND age < 120
  AND gender IS NOT NULL AND length(gender) <= 10 AND ward IS NOT NULL AND length(ward) <= 50
  AND patient_id IN (SELECT patient_id FROM patients GROUP BY patient_id HAVING count(*) = 1)
