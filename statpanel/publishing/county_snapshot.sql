SELECT batch_id, unnest(
           CASE WHEN pctui_pt IS DISTINCT FROM 'N/A' THEN struct_pack(
               name, geoid, stabrev, percent_uninsured := plain_decimal(pctui_pt) / 100,
               "time" := whole_int(p.time), state, county
           ) END
       )
FROM payload_data_rows p
WHERE dataset = 'county' AND request_year = 2018
