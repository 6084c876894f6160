SELECT *
FROM (
    SELECT geoid, first(name ORDER BY data_year DESC) AS name FROM current_counties GROUP BY geoid
)
JOIN (
    SELECT * FROM (SELECT geoid, 'rate_' || data_year AS heading, rate FROM current_counties)
    PIVOT (max(rate) FOR heading IN (
        'rate_2008', 'rate_2009', 'rate_2010', 'rate_2011', 'rate_2012', 'rate_2013', 'rate_2014',
        'rate_2015', 'rate_2016', 'rate_2017', 'rate_2018'
    ))
) USING (geoid)
