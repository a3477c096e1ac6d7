-- uses: visits, patient_demographics, encounter_facility
WITH of_patients AS (
    SELECT patient_id, race, race1, ethnicity, ethncty, county, patcnty
    FROM visits JOIN patients USING (patient_id) JOIN patient_demographics USING (patient_id)
), of_sites AS (
    SELECT organization_id, organization_name, oshpd_id9, city
    FROM visits JOIN organizations USING (organization_id) JOIN encounter_facility USING (encounter_id)
)
SELECT lookup, coalesce(raw, '(null)') AS raw_value, count(*) AS encounter_count, count(DISTINCT id) AS source_count
FROM (
    SELECT 'race' AS lookup, race AS raw, patient_id AS id FROM of_patients WHERE race1 = '99'
    UNION ALL SELECT 'ethnicity', ethnicity, patient_id FROM of_patients WHERE ethncty = '99'
    UNION ALL SELECT 'county', county, patient_id FROM of_patients WHERE patcnty = '00'
    UNION ALL SELECT 'facility', organization_name, organization_id FROM of_sites WHERE oshpd_id9 = ''
    UNION ALL SELECT 'city', s.city, organization_id FROM of_sites s ANTI JOIN gazetteer g
        ON lower(g.city) = lower(s.city)
)
GROUP BY ALL
