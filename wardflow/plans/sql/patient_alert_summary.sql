SELECT patient_id, CAST(count(*) AS BIGINT) AS alerts,
       CAST(count(*) FILTER (WHERE acknowledged) AS BIGINT) AS acknowledged,
       CAST(count(*) FILTER (WHERE NOT acknowledged) AS BIGINT) AS open,
       CAST(count(*) FILTER (WHERE acknowledged IS NULL) AS BIGINT) AS unknown,
       CAST(count(*) FILTER (WHERE severity = 'CRITICAL') AS BIGINT) AS critical,
       max(created_at) AS last_alert_at
FROM alerts GROUP BY patient_id
