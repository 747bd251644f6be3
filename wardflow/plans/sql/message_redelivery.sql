SELECT arg_min(topic, (timestamp, "partition", "offset")) AS topic,
       arg_min("partition", (timestamp, "partition", "offset")) AS "partition",
       arg_min("offset", (timestamp, "partition", "offset")) AS "offset",
       CAST(count(*) AS BIGINT) AS copies,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1000000.0 AS spread_seconds
FROM vital_messages GROUP BY topic, key, value HAVING count(*) > 1
