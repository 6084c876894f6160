SELECT payload_id,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN records IS NULL THEN 'malformed'
            WHEN len(records) = 1 THEN 'empty' ELSE 'ok' END AS verdict,
       (len(records) - 1)::INTEGER AS n_rows,
       len([r FOR r IN records IF len(r) != len(records[1])])::INTEGER AS n_ragged,
       CASE WHEN records IS NOT NULL THEN nullif(array_to_string(
           [name FOR name IN ['NAME', 'STABREV', 'PCTUI_PT', 'time', 'state']
            IF list_position(records[1], name) IS NULL], ','
       ), '') END AS absent_columns,
       CASE WHEN records IS NOT NULL THEN nullif(
           min(payload_id) OVER (PARTITION BY batch_id, http_status, body), payload_id
       ) END AS repeat_of
FROM parsed_payloads
