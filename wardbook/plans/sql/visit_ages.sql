-- The age fields of encounters of every class.
-- uses: visits, people
WITH ages AS (
    SELECT encounter_id, patient_id, encounter_class, side,
        CASE WHEN day - born < 366 THEN greatest(day - born, 1) ELSE 0 END::INT AS days,
        year(day) - year(born) AS apart,
        born + to_years(apart::INT) AS birthday,
        CASE WHEN day >= born THEN apart - (birthday > day)::INT ELSE apart + (birthday < day)::INT END::INT AS years,
        printf('%02d', floor((years + 1) / 5)::INT) AS band5,
        printf('%02d', floor((years + 1) / 10)::INT) AS band10
    FROM (SELECT *, unnest(['in', 'out']) AS side, unnest([start_day, stop_day]) AS day FROM visits)
    JOIN people USING (patient_id)
)
SELECT encounter_id, a.patient_id, a.encounter_class, a.days AS agdyadm, d.days AS agdydsch,
    a.years AS agyradm, d.years AS agyrdsch, a.band5 AS agecatadm, d.band5 AS agecatdsch, d.band10 AS agecatdsch10
FROM ages a JOIN ages d USING (encounter_id)
WHERE a.side = 'in' AND d.side = 'out'
