WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id
              ORDER BY window_start DESC, created_at DESC NULLS LAST, id DESC) AS rn
    FROM ews_scores) WHERE rn = 1
), dist AS (
  SELECT risk_level, CAST(count(*) AS BIGINT) AS n FROM latest WHERE risk_level IS NOT NULL GROUP BY risk_level
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM patients) AS total_patients,
       (SELECT CAST(count(*) AS BIGINT) FROM alerts WHERE acknowledged = false) AS active_alerts,
       coalesce((SELECT CASE WHEN count(*) = 0 THEN NULL
                             ELSE sign(sum(score)) * floor((200 * abs(sum(score)) + count(*)) / (2 * count(*))) / 100.0 END
                 FROM latest), 0.0) AS avg_score,
       (SELECT map_from_entries(list((risk_level, n) ORDER BY risk_level)) FROM dist) AS patients_by_risk
