SELECT *, non_group + medicare + military AS other
FROM (
    SELECT row_id, location, data_year, plain_decimal(c.non_group) AS non_group,
           plain_decimal(c.medicare) AS medicare, plain_decimal(c.military) AS military
    FROM coverage_rows c
)
