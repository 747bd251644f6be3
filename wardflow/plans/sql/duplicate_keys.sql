SELECT 'vital_signs' AS table_name, patient_id, vital_type, recorded_at AS at,
       CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT value) AS BIGINT) AS distinct_values
FROM vital_signs GROUP BY patient_id, vital_type, recorded_at HAVING count(*) > 1
UNION ALL
SELECT 'ews_scores', patient_id, CAST(NULL AS VARCHAR), window_start,
       CAST(count(*) AS BIGINT), CAST(count(DISTINCT score) AS BIGINT)
FROM ews_scores GROUP BY patient_id, window_start HAVING count(*) > 1
