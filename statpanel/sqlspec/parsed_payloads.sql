-- Every response, with its records if it is usable.
SELECT *,
       CASE WHEN http_status = 200 AND json_valid(body) THEN
           CASE WHEN list_distinct(json_type(body, '$[*]')) = ['ARRAY']
                     AND list_has_all(['VARCHAR', 'NULL'], json_type(body, '$[*][*]'))
                THEN from_json(body, '[["VARCHAR"]]') END
       END AS records
FROM api_payloads
