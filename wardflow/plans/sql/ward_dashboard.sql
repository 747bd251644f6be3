WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id
              ORDER BY window_start DESC, created_at DESC NULLS LAST, id DESC) AS rn
    FROM ews_scores) WHERE rn = 1
), active AS (
  SELECT patient_id, count(*) AS n FROM alerts WHERE acknowledged = false GROUP BY patient_id
), pw AS (
  SELECT p.ward, l.score, l.risk_level, coalesce(a.n, 0) AS n
  FROM patients p LEFT JOIN latest l ON p.patient_id = l.patient_id LEFT JOIN active a ON p.patient_id = a.patient_id
)
SELECT ward, CAST(count(*) AS BIGINT) AS patients, CAST(count(score) AS BIGINT) AS scored,
       CASE WHEN count(score) = 0 THEN NULL
            ELSE sign(sum(score)) * floor((200 * abs(sum(score)) + count(score)) / (2 * count(score))) / 100.0 END AS avg_score,
       CAST(count(*) FILTER (WHERE risk_level = 'CRITICAL') AS BIGINT) AS critical,
       CAST(sum(n) AS BIGINT) AS active_alerts
FROM pw GROUP BY ward
