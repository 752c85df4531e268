SELECT id, CAST(cts AS TIMESTAMP) AS device_cts, strftime(CAST(cts AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g') AS device_cts_text FROM article
