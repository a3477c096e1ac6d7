-- uses: visits
WITH emergencies AS (
    SELECT *, count(*) OVER (PARTITION BY patient_id) AS total_visits
    FROM visits WHERE encounter_class = 'emergency' AND patient_id IS NOT NULL AND start IS NOT NULL
)
SELECT patient_id, count(*) AS peak_visits, peak_end, count(DISTINCT organization_id) AS peak_hospitals, total_visits
FROM (SELECT DISTINCT patient_id, start_day AS peak_end FROM emergencies) JOIN emergencies USING (patient_id)
WHERE start_day BETWEEN peak_end - 364 AND peak_end
GROUP BY patient_id, peak_end, total_visits HAVING count(*) >= 4
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY count(*) DESC, peak_end) = 1
