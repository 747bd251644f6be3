SELECT patient_id, window_start, id, score, risk_level, created_at, revisions, changed FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id, window_start
            ORDER BY created_at DESC NULLS LAST, id DESC) AS rn,
         CAST(count(*) OVER (PARTITION BY patient_id, window_start) AS BIGINT) AS revisions,
         count(DISTINCT score) OVER (PARTITION BY patient_id, window_start) > 1 AS changed
  FROM ews_scores
) WHERE rn = 1
