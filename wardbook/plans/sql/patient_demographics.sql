-- uses: people
SELECT patient_id, strftime(born, '%m%d%Y') AS bthdate, strftime(born, '%m%d%Y') AS dob_raw, gender AS sex,
    CASE ethnicity WHEN 'hispanic' THEN 'E1' WHEN 'nonhispanic' THEN 'E2' ELSE '99' END AS ethncty,
    CASE race WHEN 'native' THEN 'R1' WHEN 'asian' THEN 'R2' WHEN 'black' THEN 'R3' WHEN 'hawaiian' THEN 'R4'
        WHEN 'white' THEN 'R5' WHEN 'other' THEN 'R9' ELSE '99' END AS race1,
    bare_ssn AS ssn, bare_ssn AS rln, coalesce(p.ssn, '000000001') AS abstrec, address, city, state_name,
    CASE WHEN replace(p.county, ' County', '') = 'Invalid' THEN '-' ELSE coalesce(
        (SELECT min(county_code) FROM gazetteer g WHERE g.county = replace(p.county, ' County', '')), '00')
    END AS patcnty,
    coalesce(zip, 'XXXXX') AS patzip, 'US' AS country
FROM people p
