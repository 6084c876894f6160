SELECT *, pctui_pt / 100 AS percent_uninsured, nui_pt / 1000000 AS millions_uninsured
FROM (
    SELECT row_id, whole_bigint(r.nui_pt) AS nui_pt, plain_decimal(r.pctui_pt) AS pctui_pt
    FROM race_rows r
)
