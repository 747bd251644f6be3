WITH current AS (
  SELECT patient_id, features FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id, window_start ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
    FROM ews_scores) WHERE rn = 1 AND json_valid(features) AND json_type(features) = 'OBJECT'
), means AS (
  SELECT patient_id, CAST(features->'heart_rate' AS DOUBLE) AS hr, CAST(features->'spo2' AS DOUBLE) AS ox,
         CAST(features->'bp_sys' AS DOUBLE) AS bp, CAST(features->'temperature' AS DOUBLE) AS tp,
         CAST(features->'resp_rate' AS DOUBLE) AS rr
  FROM current
), points AS (
  SELECT ward,
    CASE WHEN hr IS NULL THEN 0 WHEN hr <= 40 THEN 3 WHEN hr <= 50 THEN 1 WHEN hr <= 90 THEN 0 WHEN hr <= 110 THEN 1 WHEN hr <= 130 THEN 2 ELSE 3 END AS heart_rate,
    CASE WHEN ox IS NULL THEN 0 WHEN ox <= 91 THEN 3 WHEN ox <= 93 THEN 2 WHEN ox <= 95 THEN 1 ELSE 0 END AS spo2,
    CASE WHEN bp IS NULL THEN 0 WHEN bp <= 90 THEN 3 WHEN bp <= 100 THEN 2 WHEN bp <= 110 THEN 1 WHEN bp <= 219 THEN 0 ELSE 3 END AS blood_pressure_sys,
    CASE WHEN tp IS NULL THEN 0 WHEN tp <= 35 THEN 3 WHEN tp <= 36 THEN 1 WHEN tp <= 38 THEN 0 WHEN tp <= 39 THEN 1 ELSE 2 END AS temperature,
    CASE WHEN rr IS NULL THEN 0 WHEN rr <= 8 THEN 3 WHEN rr <= 11 THEN 1 WHEN rr <= 20 THEN 0 WHEN rr <= 24 THEN 2 ELSE 3 END AS resp_rate
  FROM means JOIN patients USING (patient_id)
), alerted AS (
  SELECT *, heart_rate + spo2 + blood_pressure_sys + temperature + resp_rate AS total FROM points WHERE total >= 5
), long AS (
  SELECT ward, total, unnest([{'v': 'heart_rate', 'p': heart_rate}, {'v': 'spo2', 'p': spo2},
    {'v': 'blood_pressure_sys', 'p': blood_pressure_sys}, {'v': 'temperature', 'p': temperature}, {'v': 'resp_rate', 'p': resp_rate}]) AS x
  FROM alerted
)
SELECT ward, x.v AS vital_type, count(*) AS alerted, count(CASE WHEN x.p > 0 THEN 1 END) AS contributing,
       CAST(sum(x.p) AS BIGINT) AS points, count(CASE WHEN total - x.p < 5 THEN 1 END) AS decisive
FROM long GROUP BY ward, x.v
