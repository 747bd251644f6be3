SELECT CAST(position AS BIGINT) AS position, patient_id, name, age, gender, ward, admitted_at
FROM (SELECT *, row_number() OVER (ORDER BY patient_id) AS position FROM patients)
WHERE position > 20 AND position <= 40
