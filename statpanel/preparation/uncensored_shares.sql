WITH typed AS (
    SELECT c.military IS NOT DISTINCT FROM '<.01' AS hit, row_id, location, data_year,
           plain_decimal(c.employer) AS employer, plain_decimal(c.medicaid) AS medicaid,
           if(hit, 0, plain_decimal(c.military)) AS military,
           plain_decimal(c.uninsured) AS uninsured,
           plain_decimal(non_group) + plain_decimal(medicare)
               + if(hit, 0, plain_decimal(c.military)) AS other
    FROM coverage_rows c
)
SELECT 'cell' AS scope, * EXCLUDE (hit) FROM typed
UNION ALL SELECT 'row', * EXCLUDE (hit) FROM typed WHERE NOT hit
UNION ALL SELECT 'row', row_id, '0', 0, 0, 0, 0, 0, 0 FROM typed WHERE hit
