WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id
              ORDER BY window_start DESC, created_at DESC NULLS LAST, id DESC) AS rn
    FROM ews_scores) WHERE rn = 1
)
SELECT risk_level, CAST(count(*) AS BIGINT) AS patients FROM latest GROUP BY risk_level
