WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id, window_start
              ORDER BY created_at DESC NULLS LAST, id DESC) AS rn FROM ews_scores) WHERE rn = 1
)
SELECT c.patient_id, c.window_start, p.score AS prev_score, c.score, c.score - p.score AS rise
FROM cur c JOIN cur p ON c.patient_id = p.patient_id AND p.window_start = c.window_start - INTERVAL 5 MINUTE
WHERE c.score - p.score >= 3
