SELECT batch_id, name, stabrev, whole_bigint(nui_pt) AS number_uninsured,
       plain_decimal(pctui_pt) / 100 AS percent_uninsured, racecat, race_desc AS race_category,
       whole_int(p.time) AS time, state
FROM payload_data_rows p
WHERE dataset = 'race'
