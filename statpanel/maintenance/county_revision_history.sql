WITH fetches AS (
    SELECT geoid, data_year, fetched_at, whole_bigint(nui_pt) AS number_uninsured,
           plain_decimal(pctui_pt) AS rate
    FROM county_rows
    QUALIFY row_number() OVER (PARTITION BY geoid, data_year, fetched_at ORDER BY row_id DESC) = 1
), changes AS (
    SELECT * FROM fetches
    WINDOW by_fetch AS (PARTITION BY geoid, data_year ORDER BY fetched_at)
    QUALIFY row_number() OVER by_fetch = 1
         OR number_uninsured IS DISTINCT FROM lag(number_uninsured) OVER by_fetch
         OR rate IS DISTINCT FROM lag(rate) OVER by_fetch
)
SELECT geoid, data_year, (row_number() OVER by_change)::INTEGER AS version, number_uninsured, rate,
       fetched_at AS valid_from, lead(fetched_at) OVER by_change AS valid_to
FROM changes
WINDOW by_change AS (PARTITION BY geoid, data_year ORDER BY fetched_at)
