SELECT batch_id, name, stabrev, whole_bigint(p.nui_pt) AS nui_pt,
       plain_decimal(p.pctui_pt) AS pctui_pt, agecat, age_desc, whole_int(p.time) AS time, state
FROM payload_data_rows p
WHERE dataset = 'age'
