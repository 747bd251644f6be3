WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id
              ORDER BY window_start DESC, created_at DESC NULLS LAST, id DESC) AS rn
    FROM ews_scores) WHERE rn = 1
)
SELECT p.patient_id, p.name, p.age, p.gender, p.ward, p.admitted_at,
       l.id AS latest_score_id, l.score AS latest_score, l.risk_level AS latest_risk_level,
       l.window_start AS latest_window_start
FROM patients p LEFT JOIN latest l ON p.patient_id = l.patient_id
