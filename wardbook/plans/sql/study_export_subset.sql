-- uses: patient_cohort
WITH mothers AS (
    SELECT patient_id FROM patient_cohort WHERE is_mother
), kept_encounters AS (
    FROM encounters WHERE patient_id IN (FROM mothers)
), their_visits AS (
    SELECT encounter_id FROM kept_encounters
), kept_claims AS (
    FROM claim_lines WHERE patient_id IN (FROM mothers) OR encounter_id IN (FROM their_visits)
), kept_coverages AS (
    FROM coverages WHERE coverage_id IN (
        SELECT coverage_id FROM coverages WHERE patient_id IN (FROM mothers) UNION SELECT coverage_id FROM kept_claims
    )
)
SELECT table_name, array_to_string(list_transform(cells, lambda cell: coalesce(cell, '')), '|') AS record
FROM (
    SELECT 'patients' AS table_name, [*COLUMNS(*)] AS cells FROM patients WHERE patient_id IN (FROM mothers)
    UNION ALL SELECT 'encounters', [*COLUMNS(*)] FROM kept_encounters
    UNION ALL SELECT 'procedure_lines', [line_no::VARCHAR, *COLUMNS(* EXCLUDE line_no)] FROM procedure_lines
        WHERE patient_id IN (FROM mothers) OR encounter_id IN (FROM their_visits)
    UNION ALL SELECT 'claim_lines', [line_no::VARCHAR, *COLUMNS(* EXCLUDE line_no)] FROM kept_claims
    UNION ALL SELECT 'coverages', [line_no::VARCHAR, *COLUMNS(* EXCLUDE line_no)] FROM kept_coverages
    UNION ALL SELECT 'observations', [*COLUMNS(*)] FROM observations
        WHERE patient_id IN (FROM mothers) OR encounter_id IN (FROM their_visits)
    UNION ALL SELECT 'organizations', [*COLUMNS(*)] FROM organizations
        WHERE organization_id IN (SELECT organization_id FROM kept_encounters)
    UNION ALL SELECT 'payers', [*COLUMNS(*)] FROM payers
        WHERE payer_id IN (SELECT payer_id FROM kept_encounters UNION SELECT payer_id FROM kept_coverages)
)
