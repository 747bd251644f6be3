-- window scores of the stored history: valid rows, copies counted once, registered patients
WITH r AS (
  SELECT DISTINCT patient_id, vital_type, recorded_at, value FROM vital_signs
  WHERE patient_id IN (SELECT patient_id FROM patients)
    AND vital_type IN ('heart_rate', 'spo2', 'blood_pressure_sys', 'blood_pressure_dia', 'temperature', 'resp_rate')
    AND isfinite(value)
), w AS (
  SELECT patient_id, to_timestamp(floor(epoch_us(recorded_at) / 300000000) * 300) AS window_start,
    CAST(sum(CAST(value AS DECIMAL(18,6))) FILTER (WHERE vital_type = 'heart_rate') AS DOUBLE) / count(*) FILTER (WHERE vital_type = 'heart_rate') AS heart_rate,
    CAST(sum(CAST(value AS DECIMAL(18,6))) FILTER (WHERE vital_type = 'spo2') AS DOUBLE) / count(*) FILTER (WHERE vital_type = 'spo2') AS spo2,
    CAST(sum(CAST(value AS DECIMAL(18,6))) FILTER (WHERE vital_type = 'blood_pressure_sys') AS DOUBLE) / count(*) FILTER (WHERE vital_type = 'blood_pressure_sys') AS blood_pressure_sys,
    CAST(sum(CAST(value AS DECIMAL(18,6))) FILTER (WHERE vital_type = 'blood_pressure_dia') AS DOUBLE) / count(*) FILTER (WHERE vital_type = 'blood_pressure_dia') AS blood_pressure_dia,
    CAST(sum(CAST(value AS DECIMAL(18,6))) FILTER (WHERE vital_type = 'temperature') AS DOUBLE) / count(*) FILTER (WHERE vital_type = 'temperature') AS temperature,
    CAST(sum(CAST(value AS DECIMAL(18,6))) FILTER (WHERE vital_type = 'resp_rate') AS DOUBLE) / count(*) FILTER (WHERE vital_type = 'resp_rate') AS resp_rate
  FROM r GROUP BY 1, 2
), p AS (
  SELECT *,
    CASE WHEN heart_rate IS NULL THEN 0 WHEN heart_rate <= 40 THEN 3 WHEN heart_rate <= 50 THEN 1 WHEN heart_rate <= 90 THEN 0 WHEN heart_rate <= 110 THEN 1 WHEN heart_rate <= 130 THEN 2 ELSE 3 END
  + CASE WHEN spo2 IS NULL THEN 0 WHEN spo2 <= 91 THEN 3 WHEN spo2 <= 93 THEN 2 WHEN spo2 <= 95 THEN 1 ELSE 0 END
  + CASE WHEN blood_pressure_sys IS NULL THEN 0 WHEN blood_pressure_sys <= 90 THEN 3 WHEN blood_pressure_sys <= 100 THEN 2 WHEN blood_pressure_sys <= 110 THEN 1 WHEN blood_pressure_sys <= 219 THEN 0 ELSE 3 END
  + CASE WHEN temperature IS NULL THEN 0 WHEN temperature <= 35 THEN 3 WHEN temperature <= 36 THEN 1 WHEN temperature <= 38 THEN 0 WHEN temperature <= 39 THEN 1 ELSE 2 END
  + CASE WHEN resp_rate IS NULL THEN 0 WHEN resp_rate <= 8 THEN 3 WHEN resp_rate <= 11 THEN 1 WHEN resp_rate <= 20 THEN 0 WHEN resp_rate <= 24 THEN 2 ELSE 3 END AS score,
    (heart_rate IS NULL)::INT + (spo2 IS NULL)::INT + (blood_pressure_sys IS NULL)::INT + (temperature IS NULL)::INT + (resp_rate IS NULL)::INT AS missing_vitals
  FROM w
)
SELECT patient_id || ':' || CAST(CAST(epoch(window_start) AS BIGINT) AS VARCHAR) AS score_id, patient_id, window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, heart_rate, spo2, blood_pressure_sys, blood_pressure_dia, temperature, resp_rate,
       CAST(missing_vitals AS INTEGER) AS missing_vitals, CAST(score AS INTEGER) AS score,
       CASE WHEN score >= 12 THEN 'CRITICAL' WHEN score >= 7 THEN 'HIGH' WHEN score >= 5 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM p
