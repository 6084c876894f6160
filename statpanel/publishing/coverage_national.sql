SELECT batch_id, year, unnest(['Medicaid', 'Employer', 'Other', 'Uninsured']) AS source,
       unnest([
           plain_decimal(medicaid), plain_decimal(employer),
           plain_decimal(non_group) + plain_decimal(medicare) + plain_decimal(military),
           plain_decimal(uninsured)
       ]) AS percent,
       unnest([1, 2, 3, 4]) AS color_order
FROM coverage_report_rows
WHERE year BETWEEN 2008 AND 2019 AND location = 'United States' AND military IS DISTINCT FROM '<.01'
