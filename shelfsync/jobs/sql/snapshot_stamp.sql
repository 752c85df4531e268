WITH requests AS (
    SELECT DISTINCT request_id, received_at, body FROM stock_requests
), judged AS (
    SELECT *, CASE
        WHEN body IS NULL OR NOT coalesce(json_valid(body), false) THEN 'invalid_json'
        WHEN json_type(body) = 'OBJECT' THEN NULL
        WHEN json_type(body) = 'ARRAY'
             AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true) THEN NULL
        ELSE 'wrong_shape' END AS reason
    FROM requests
), items AS (
    SELECT request_id, received_at, 0 AS seq, json(body) AS item FROM judged
    WHERE reason IS NULL AND json_type(body) = 'OBJECT'
    UNION ALL
    SELECT request_id, received_at, i AS seq, json_extract(body, '$[' || i || ']') AS item
    FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM judged
          WHERE reason IS NULL AND json_type(body) = 'ARRAY')
), parsed AS (
    SELECT request_id, CAST(seq AS BIGINT) AS seq,
           json_extract_string(item, '$.warehouseId') AS warehouse_id,
           json_extract_string(item, '$.articleId') AS article_id,
           json_extract_string(item, '$.stockBatch') AS stock_batch,
           CASE WHEN json_type(item, '$.qty') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(json_extract(item, '$.qty') AS DOUBLE)
                WHEN json_type(item, '$.qty') = 'VARCHAR'
                THEN TRY_CAST(trim(json_extract_string(item, '$.qty')) AS DOUBLE) END AS qty,
           json_extract_string(item, '$.timestamp') AS client_ts,
           received_at
    FROM items
) SELECT request_id, seq, client_ts, received_at AS snapshot_ts FROM parsed
