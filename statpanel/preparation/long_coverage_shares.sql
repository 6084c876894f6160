SELECT row_id, location, data_year, source, plain_decimal(cell) AS share
FROM coverage_rows UNPIVOT INCLUDE NULLS (
    cell FOR source IN (employer, non_group, medicaid, medicare, military, uninsured)
)
