-- uses: visits
WITH registry AS (
    SELECT ltrim(hospital_name, ' ') AS organization_name, ltrim(facility_id, ' ') AS facility_id
    FROM hospitals
    QUALIFY line_no = max(line_no) OVER (PARTITION BY ltrim(hospital_name, ' '))
), sites AS (
    SELECT organization_id, o.organization_name AS facility_name,
        coalesce(right(facility_id, 6), '') AS oshpd_id, coalesce(right(facility_id, 9), '') AS oshpd_id9,
        left(zip, 5) AS hplzip,
        coalesce((SELECT min(county_code) FROM gazetteer g WHERE lower(g.city) = lower(o.city)), '19') AS hplcnty
    FROM organizations o LEFT JOIN registry USING (organization_name)
)
SELECT encounter_id, facility_name, oshpd_id, oshpd_id9, hplzip, hplcnty
FROM visits LEFT JOIN sites USING (organization_id)
