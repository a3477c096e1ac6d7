-- uses: visits, people, patient_demographics, encounter_ages
WITH by_dimension AS (
    SELECT v.patient_id, organization_id, los, charge,
        unnest(['sex', 'race', 'ethnicity', 'age', 'total']) AS dimension,
        unnest([sex_code, race1, ethncty, coalesce(agecatdsch10, 'UNKNOWN'), 'ALL']) AS category
    FROM visits v
    JOIN people USING (patient_id) JOIN patient_demographics USING (patient_id) JOIN encounter_ages USING (encounter_id)
)
SELECT hospital, dimension, category, count(*) AS discharges, count(DISTINCT patient_id) AS patients,
    avg(los) AS mean_los, sum(charge)::BIGINT AS total_charge
FROM (SELECT *, unnest([coalesce(organization_id, 'UNKNOWN'), 'ALL']) AS hospital FROM by_dimension)
GROUP BY ALL
