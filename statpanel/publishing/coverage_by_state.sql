SELECT batch_id, location, plain_decimal(c.employer) AS employer,
       plain_decimal(c.medicaid) AS medicaid, plain_decimal(c.uninsured) AS uninsured, year,
       plain_decimal(non_group) + plain_decimal(medicare) + plain_decimal(military) AS other,
       expanded_medicaid, location AS name, state
FROM coverage_report_rows c
JOIN flagged_state_codes USING (batch_id, location)
WHERE year IN (2008, 2018) AND military IS DISTINCT FROM '<.01'
