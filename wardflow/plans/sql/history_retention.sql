WITH history AS (
  SELECT DISTINCT patient_id, vital_type, recorded_at, value
  FROM vital_signs
  WHERE patient_id IN (SELECT patient_id FROM patients)
    AND vital_type IN ('heart_rate', 'spo2', 'blood_pressure_sys', 'blood_pressure_dia', 'temperature', 'resp_rate')
    AND isfinite(value) AND recorded_at IS NOT NULL
)
SELECT patient_id, vital_type, date_trunc('hour', recorded_at) AS hour_start, count(*) AS readings, avg(value) AS mean,
       min(value) AS lowest, max(value) AS highest,
       date_trunc('hour', recorded_at) < TIMESTAMPTZ '2025-06-06 00:00:00+00' AS summarised
FROM history
GROUP BY ALL
