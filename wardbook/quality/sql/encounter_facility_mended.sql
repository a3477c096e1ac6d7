-- uses: visits, encounter_facility, lookup_near_matches
WITH sure AS (
    SELECT lookup, raw_value, listed_name, listed_code FROM lookup_near_matches best
    WHERE place = 1 AND listed_code <> '' AND 4 * distance <= length(listed_name) AND NOT EXISTS (
        FROM lookup_near_matches rival
        WHERE rival.lookup = best.lookup AND rival.raw_value = best.raw_value
            AND rival.listed_code IS DISTINCT FROM best.listed_code
            AND (rival.distance = best.distance OR length(rival.listed_name) > length(best.listed_name))
    )
)
SELECT encounter_id, coalesce(hospital.listed_name, facility_name) AS facility_name,
    coalesce(right(hospital.listed_code, 6), oshpd_id) AS oshpd_id,
    coalesce(right(hospital.listed_code, 9), oshpd_id9) AS oshpd_id9,
    hplzip, coalesce(town.listed_code, hplcnty) AS hplcnty
FROM encounter_facility JOIN visits USING (encounter_id)
LEFT JOIN organizations site USING (organization_id)
LEFT JOIN sure hospital ON hospital.lookup = 'facility' AND hospital.raw_value = site.organization_name
LEFT JOIN sure town ON town.lookup = 'city' AND town.raw_value = site.city
