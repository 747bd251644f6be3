WITH current AS (
  SELECT patient_id, window_start, score FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id, window_start ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
    FROM ews_scores) WHERE rn = 1
), thresholds AS (
  SELECT CAST(t AS INTEGER) AS threshold FROM range(1, 12) r(t)
), crises AS (
  SELECT patient_id, min(window_start) AS crisis FROM current WHERE score >= 12 GROUP BY patient_id
), alarms AS (
  SELECT threshold, patient_id, min(window_start) AS first, count(*) AS n
  FROM thresholds JOIN current ON score >= threshold GROUP BY ALL
), leads AS (
  SELECT a.*, crisis, CASE WHEN first < crisis THEN epoch_us(crisis) - epoch_us(first) END AS lead
  FROM alarms a LEFT JOIN crises USING (patient_id)
)
SELECT t.threshold, CAST(coalesce(sum(n), 0) AS BIGINT) AS alarms, count(patient_id) AS alarmed_patients,
       (SELECT count(*) FROM crises) AS crises, count(lead) AS announced,
       count(CASE WHEN patient_id IS NOT NULL AND crisis IS NULL THEN 1 END) AS false_alarm_patients,
       quantile_disc(lead, 0.5) / 60000000.0 AS median_lead_minutes
FROM thresholds t LEFT JOIN leads USING (threshold) GROUP BY t.threshold
