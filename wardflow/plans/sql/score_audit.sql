WITH f AS (
  SELECT id, score, risk_level,
    features IS NOT NULL AND json_valid(features) AND json_type(features) = 'OBJECT' AS obj,
    CASE WHEN json_type(features, '$.heart_rate') IN ('DOUBLE','BIGINT','UBIGINT','INTEGER') THEN CAST(json_extract(features, '$.heart_rate') AS DOUBLE) END AS hr,
    CASE WHEN json_type(features, '$.spo2') IN ('DOUBLE','BIGINT','UBIGINT','INTEGER') THEN CAST(json_extract(features, '$.spo2') AS DOUBLE) END AS spo2,
    CASE WHEN json_type(features, '$.bp_sys') IN ('DOUBLE','BIGINT','UBIGINT','INTEGER') THEN CAST(json_extract(features, '$.bp_sys') AS DOUBLE) END AS bp,
    CASE WHEN json_type(features, '$.temperature') IN ('DOUBLE','BIGINT','UBIGINT','INTEGER') THEN CAST(json_extract(features, '$.temperature') AS DOUBLE) END AS temp,
    CASE WHEN json_type(features, '$.resp_rate') IN ('DOUBLE','BIGINT','UBIGINT','INTEGER') THEN CAST(json_extract(features, '$.resp_rate') AS DOUBLE) END AS resp
  FROM ews_scores
), c AS (
  SELECT id, score, risk_level,
    CASE WHEN obj THEN CAST(
      CASE WHEN hr IS NULL THEN 0 WHEN hr <= 40 THEN 3 WHEN hr <= 50 THEN 1 WHEN hr <= 90 THEN 0 WHEN hr <= 110 THEN 1 WHEN hr <= 130 THEN 2 ELSE 3 END
    + CASE WHEN spo2 IS NULL THEN 0 WHEN spo2 <= 91 THEN 3 WHEN spo2 <= 93 THEN 2 WHEN spo2 <= 95 THEN 1 ELSE 0 END
    + CASE WHEN bp IS NULL THEN 0 WHEN bp <= 90 THEN 3 WHEN bp <= 100 THEN 2 WHEN bp <= 110 THEN 1 WHEN bp <= 219 THEN 0 ELSE 3 END
    + CASE WHEN temp IS NULL THEN 0 WHEN temp <= 35 THEN 3 WHEN temp <= 36 THEN 1 WHEN temp <= 38 THEN 0 WHEN temp <= 39 THEN 1 ELSE 2 END
    + CASE WHEN resp IS NULL THEN 0 WHEN resp <= 8 THEN 3 WHEN resp <= 11 THEN 1 WHEN resp <= 20 THEN 0 WHEN resp <= 24 THEN 2 ELSE 3 END AS INTEGER) END AS computed_score,
    CASE WHEN score >= 12 THEN 'CRITICAL' WHEN score >= 7 THEN 'HIGH' WHEN score >= 5 THEN 'MEDIUM' WHEN score >= 0 THEN 'LOW' END AS expected_risk
  FROM f
), r AS (
  SELECT *, coalesce(computed_score <> score, false) AS sb, NOT coalesce(risk_level = expected_risk, false) AS rb FROM c
)
SELECT id, score AS stored_score, computed_score, risk_level AS stored_risk, expected_risk,
       CASE WHEN sb AND rb THEN 'both' WHEN sb THEN 'score_mismatch' ELSE 'risk_mismatch' END AS reason
FROM r WHERE sb OR rb
