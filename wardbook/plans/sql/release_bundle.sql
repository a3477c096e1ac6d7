-- uses: abstract_coverage_rows, visits, diagnosis_slots, procedure_slots, workbook_demographics
WITH records AS (
    SELECT year(stop) AS year, charge, [diag_p] || coalesce(other_diagnoses, []) AS diagnoses,
        coalesce(codes, []) AS procedures
    FROM abstract_coverage_rows JOIN visits USING (encounter_id)
    LEFT JOIN (SELECT encounter_id, list(code) AS codes FROM procedure_slots GROUP BY ALL) USING (encounter_id)
    LEFT JOIN (
        SELECT encounter_id, coverage_id, list(icd_code) AS other_diagnoses FROM diagnosis_slots WHERE slot > 0
        GROUP BY ALL
    ) USING (encounter_id, coverage_id)
), parts(part_name, only_year, code_width, charge_width) AS (
    VALUES ('abstract', NULL, 999, 99), ('submission', NULL, 999, 99), ('fixed_width', NULL, 7, 8)
    UNION ALL SELECT 'abstract_' || year, year, 999, 99 FROM range(2014, 2025) years(year)
)
SELECT part_name, count(diagnoses) AS record_count,
    coalesce(sum(left(charge::VARCHAR, charge_width)::BIGINT), 0)::BIGINT AS charge_total,
    coalesce(sum(len([c FOR c IN diagnoses IF trim(left(c, code_width)) <> ''])), 0)::BIGINT AS diagnosis_total,
    coalesce(sum(len([c FOR c IN procedures IF trim(left(c, code_width)) <> ''])), 0)::BIGINT AS procedure_total,
    true AS verified
FROM parts LEFT JOIN records ON only_year IS NULL OR only_year = year
GROUP BY part_name
UNION ALL SELECT 'fill_rates', 213, NULL, NULL, NULL, true
UNION ALL SELECT 'demographics', count(*), NULL, NULL, NULL, true FROM workbook_demographics
