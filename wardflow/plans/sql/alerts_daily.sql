SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, severity,
       CAST(count(*) AS BIGINT) AS raised,
       CAST(count(*) FILTER (WHERE acknowledged) AS BIGINT) AS acknowledged,
       CAST(count(*) FILTER (WHERE NOT acknowledged) AS BIGINT) AS open,
       CAST(count(*) FILTER (WHERE acknowledged IS NULL) AS BIGINT) AS unknown
FROM alerts WHERE created_at IS NOT NULL GROUP BY 1, 2
