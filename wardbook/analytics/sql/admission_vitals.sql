-- uses: visits, timed_observations
WITH readings AS (
    SELECT DISTINCT encounter_id, description AS sign, taken, obs_value, try_cast(obs_value AS DOUBLE) AS value
    FROM timed_observations
    WHERE description IN ('Pulse', 'Systolic pressure', 'Breathing rate', 'Temperature')
        AND regexp_full_match(obs_value, '-?\d{1,12}(\.\d\d?)?')
)
SELECT v.encounter_id,
    first(value ORDER BY taken, value) FILTER (sign = 'Pulse') AS pulse,
    first(value ORDER BY taken, value) FILTER (sign = 'Systolic pressure') AS systolic,
    first(value ORDER BY taken, value) FILTER (sign = 'Breathing rate') AS breathing,
    first(value ORDER BY taken, value) FILTER (sign = 'Temperature') AS temperature,
    count(sign) AS readings
FROM visits v LEFT JOIN readings r ON r.encounter_id = v.encounter_id AND taken BETWEEN start
    AND start + INTERVAL 24 HOURS
WHERE encounter_class = 'inpatient' AND start IS NOT NULL
GROUP BY v.encounter_id
