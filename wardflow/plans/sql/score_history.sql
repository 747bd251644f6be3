SELECT patient_id, CAST(rank AS INTEGER) AS rank, id, score, risk_level, window_start, window_end, created_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id
            ORDER BY window_start DESC, created_at DESC NULLS LAST, id DESC) AS rank
  FROM ews_scores WHERE patient_id IN (SELECT patient_id FROM patients)
) WHERE rank <= 20
