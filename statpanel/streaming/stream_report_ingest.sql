SELECT file_id, row_no, year, if(location = 'United States', 'rollup', 'detail') AS half, location,
       plain_decimal(c.employer) AS employer, plain_decimal(c.medicaid) AS medicaid,
       plain_decimal(c.uninsured) AS uninsured,
       plain_decimal(non_group) + plain_decimal(medicare)
           + if(military = '<.01', 0, plain_decimal(military)) AS other
FROM coverage_report_rows c
