-- uses: visits
SELECT organization_id, p.code,
    row_number() OVER (PARTITION BY organization_id ORDER BY count(DISTINCT encounter_id) DESC, p.code)::INT AS place,
    count(DISTINCT encounter_id) AS stays, stays / all_stays AS stay_share
FROM (SELECT *, count(*) OVER (PARTITION BY organization_id) AS all_stays FROM visits
    WHERE encounter_class = 'inpatient')
JOIN procedure_lines p USING (encounter_id)
WHERE organization_id IS NOT NULL AND p.code IS NOT NULL
GROUP BY organization_id, p.code, all_stays
QUALIFY place <= 10
