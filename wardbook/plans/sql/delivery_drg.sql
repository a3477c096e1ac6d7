SELECT encounter_id, count(*) AS procedure_count,
    CASE WHEN bool_or(code = '11466000') THEN '788' WHEN bool_or(code = '85548006') THEN '768'
        WHEN bool_or(code = '66348005') THEN '807' END AS msdrg,
    CASE WHEN bool_or(code IN ('11466000', '85548006', '66348005')) THEN '14' END AS mdc
FROM procedure_lines WHERE encounter_id IS NOT NULL
GROUP BY encounter_id
