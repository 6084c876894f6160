WITH RECURSIVE usage AS (
    SELECT DISTINCT state, nullif(name, '') AS name FROM race_rows
), reachable (state, other) AS (
    SELECT state, state FROM usage
    UNION
    SELECT reachable.state, namesake.state
    FROM reachable
    JOIN usage own ON own.state = reachable.other
    JOIN usage namesake ON namesake.name = own.name
)
SELECT reachable.state, min(other) AS root_state, count(DISTINCT other) AS n_codes,
       count(DISTINCT name) AS n_names
FROM reachable
JOIN usage ON usage.state = other
GROUP BY ALL
