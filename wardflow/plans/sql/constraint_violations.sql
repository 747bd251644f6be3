WITH v AS (
  SELECT 'patients' AS table_name, patient_id AS row_key, list_sort(list_filter([
    CASE WHEN age IS NULL THEN 'age_null' END,
    CASE WHEN age IS NOT NULL AND NOT (age > 0 AND age < 120) THEN 'age_range' END,
    CASE WHEN length(gender) > 10 THEN 'gender_length' END,
    CASE WHEN gender IS NULL THEN 'gender_null' END,
    CASE WHEN length(name) > 100 THEN 'name_length' END,
    CASE WHEN name IS NULL THEN 'name_null' END,
    CASE WHEN length(patient_id) > 20 THEN 'patient_id_length' END,
    CASE WHEN length(ward) > 50 THEN 'ward_length' END,
    CASE WHEN ward IS NULL THEN 'ward_null' END], lambda x: x IS NOT NULL)) AS violations
  FROM patients
  UNION ALL
  SELECT 'vital_signs', CAST(id AS VARCHAR), list_filter([
    CASE WHEN length(unit) > 20 THEN 'unit_length' END,
    CASE WHEN length(vital_type) > 30 THEN 'vital_type_length' END], lambda x: x IS NOT NULL)
  FROM vital_signs
  UNION ALL
  SELECT 'ews_scores', CAST(id AS VARCHAR), list_filter([
    CASE WHEN length(risk_level) > 20 THEN 'risk_level_length' END,
    CASE WHEN score < 0 THEN 'score_range' END], lambda x: x IS NOT NULL)
  FROM ews_scores
  UNION ALL
  SELECT 'alerts', CAST(id AS VARCHAR), list_filter([
    CASE WHEN length(alert_type) > 30 THEN 'alert_type_length' END,
    CASE WHEN length(severity) > 20 THEN 'severity_length' END], lambda x: x IS NOT NULL)
  FROM alerts
)
SELECT * FROM v WHERE len(violations) > 0
