-- each patient's newest score row: window start, then insert time (null oldest), then id
SELECT patient_id, id, score, risk_level, window_start, created_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id
            ORDER BY window_start DESC, created_at DESC NULLS LAST, id DESC) AS rn
  FROM ews_scores
) WHERE rn = 1
