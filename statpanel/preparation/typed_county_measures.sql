SELECT row_id, number AS nui_pt, rate AS pctui_pt, nullif(concat_ws(',',
           CASE WHEN number IS NULL AND trim(c.nui_pt, ' ') NOT IN ('', 'N/A', 'NaN')
                THEN 'nui_pt' END,
           CASE WHEN rate IS NULL AND trim(c.pctui_pt, ' ') NOT IN ('', 'N/A', 'NaN')
                THEN 'pctui_pt' END
       ), '') AS bad_columns
FROM (SELECT *, whole_bigint(nui_pt) AS number, plain_decimal(pctui_pt) AS rate FROM county_rows) c
