-- uses: reported_procedures, mapped_diagnoses
SELECT kind, encounter_id, coverage_id, count(*) AS entries, count(*) - 25 AS dropped,
    count(DISTINCT code) - count(DISTINCT code) FILTER (slot < 25) AS lost_codes,
    min(code) FILTER (slot = 25) AS first_dropped
FROM (
    SELECT 'procedure' AS kind, encounter_id, '' AS coverage_id, slot, code
    FROM reported_procedures WHERE encounter_id IS NOT NULL
    UNION ALL
    SELECT 'diagnosis', encounter_id, coverage_id, slot, icd_code FROM mapped_diagnoses
)
GROUP BY ALL HAVING count(*) > 25
