SELECT payload_id, row_no, dataset, name, state, county, coalesce(race_desc, age_desc) AS category,
       whole_int(p.time) AS time, plain_decimal(pctui_pt) / 100 AS percent_uninsured
FROM payload_data_rows p
