-- The numbered rows of four releases: all inpatients, those once each, those of 2019 to 2024, and the study.
-- uses: visits, people, coverage_rows, patient_cohort
WITH all_rows AS (
    SELECT v.*, coverage_id, bare_ssn
    FROM coverage_rows JOIN visits v USING (encounter_id) JOIN people USING (patient_id)
), released AS (
    SELECT 'inpatient' AS release, * FROM all_rows WHERE encounter_class = 'inpatient'
    UNION ALL
    SELECT 'first_coverage', * FROM all_rows WHERE encounter_class = 'inpatient'
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY coverage_id) = 1
    UNION ALL
    SELECT 'yearly', * FROM all_rows WHERE encounter_class = 'inpatient' AND year(stop) BETWEEN 2019 AND 2024
    UNION ALL
    SELECT 'study', * FROM all_rows
    WHERE encounter_class = 'emergency' AND patient_id IN (SELECT patient_id FROM patient_cohort WHERE is_mother)
), counted AS (
    SELECT *, row_number() OVER (
        PARTITION BY release ORDER BY patient_id, start_time NULLS FIRST, encounter_id, coverage_id NULLS FIRST
    ) AS counter
    FROM released
), marked AS (
    SELECT *, counter = min(counter) OVER (PARTITION BY release, bare_ssn) AS is_new_ssn FROM counted
)
SELECT release, encounter_id, coverage_id, patient_id, counter, 1000000000 + counter AS data_id,
    (100000000000 + sum(is_new_ssn::INT) OVER (PARTITION BY release ORDER BY counter))::BIGINT AS pat_id
FROM marked
