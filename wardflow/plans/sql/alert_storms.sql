SELECT patient_id, to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour_start,
       CAST(count(*) AS BIGINT) AS alerts, CAST(count(*) FILTER (WHERE severity = 'CRITICAL') AS BIGINT) AS critical
FROM alerts WHERE created_at IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 6
