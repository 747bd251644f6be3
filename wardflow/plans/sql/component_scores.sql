-- points of each scored vital from the features JSON; absent, null or non-numeric scores 0
WITH f AS (
  SELECT id,
    CASE WHEN json_type(features, '$.heart_rate') IN ('DOUBLE','BIGINT','UBIGINT','INTEGER') THEN CAST(json_extract(features, '$.heart_rate') AS DOUBLE) END AS hr,
    CASE WHEN json_type(features, '$.spo2') IN ('DOUBLE','BIGINT','UBIGINT','INTEGER') THEN CAST(json_extract(features, '$.spo2') AS DOUBLE) END AS spo2,
    CASE WHEN json_type(features, '$.bp_sys') IN ('DOUBLE','BIGINT','UBIGINT','INTEGER') THEN CAST(json_extract(features, '$.bp_sys') AS DOUBLE) END AS bp,
    CASE WHEN json_type(features, '$.temperature') IN ('DOUBLE','BIGINT','UBIGINT','INTEGER') THEN CAST(json_extract(features, '$.temperature') AS DOUBLE) END AS temp,
    CASE WHEN json_type(features, '$.resp_rate') IN ('DOUBLE','BIGINT','UBIGINT','INTEGER') THEN CAST(json_extract(features, '$.resp_rate') AS DOUBLE) END AS resp
  FROM ews_scores WHERE features IS NOT NULL AND json_valid(features) AND json_type(features) = 'OBJECT'
), p AS (
  SELECT id,
    CAST(CASE WHEN hr IS NULL THEN 0 WHEN hr <= 40 THEN 3 WHEN hr <= 50 THEN 1 WHEN hr <= 90 THEN 0 WHEN hr <= 110 THEN 1 WHEN hr <= 130 THEN 2 ELSE 3 END AS INTEGER) AS hr_score,
    CAST(CASE WHEN spo2 IS NULL THEN 0 WHEN spo2 <= 91 THEN 3 WHEN spo2 <= 93 THEN 2 WHEN spo2 <= 95 THEN 1 ELSE 0 END AS INTEGER) AS spo2_score,
    CAST(CASE WHEN bp IS NULL THEN 0 WHEN bp <= 90 THEN 3 WHEN bp <= 100 THEN 2 WHEN bp <= 110 THEN 1 WHEN bp <= 219 THEN 0 ELSE 3 END AS INTEGER) AS bp_score,
    CAST(CASE WHEN temp IS NULL THEN 0 WHEN temp <= 35 THEN 3 WHEN temp <= 36 THEN 1 WHEN temp <= 38 THEN 0 WHEN temp <= 39 THEN 1 ELSE 2 END AS INTEGER) AS temp_score,
    CAST(CASE WHEN resp IS NULL THEN 0 WHEN resp <= 8 THEN 3 WHEN resp <= 11 THEN 1 WHEN resp <= 20 THEN 0 WHEN resp <= 24 THEN 2 ELSE 3 END AS INTEGER) AS resp_score,
    CAST((hr IS NULL)::INT + (spo2 IS NULL)::INT + (bp IS NULL)::INT + (temp IS NULL)::INT + (resp IS NULL)::INT AS INTEGER) AS missing_vitals
  FROM f
)
SELECT id, hr_score, spo2_score, bp_score, temp_score, resp_score, missing_vitals,
       CAST(hr_score + spo2_score + bp_score + temp_score + resp_score AS INTEGER) AS total
FROM p
