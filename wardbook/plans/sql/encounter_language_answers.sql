-- uses: visits, timed_observations
SELECT v.encounter_id, obs_value AS answer, count(obs_value) AS times_given, min(taken) AS first_time,
    count(*) OVER (PARTITION BY v.encounter_id) > 1 AS disputed
FROM visits v LEFT JOIN timed_observations o
    ON o.encounter_id = v.encounter_id AND o.description = 'Preferred language' AND obs_value IS NOT NULL
WHERE encounter_class = 'inpatient'
GROUP BY v.encounter_id, obs_value
