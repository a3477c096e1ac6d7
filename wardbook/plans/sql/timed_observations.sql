-- Observations with their valid time.
SELECT *,
    CASE WHEN regexp_full_match(obs_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
        THEN try_strptime(obs_time, '%Y-%m-%dT%H:%M:%SZ') END AS taken
FROM observations
