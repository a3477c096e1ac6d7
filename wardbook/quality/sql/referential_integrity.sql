WITH links(table_name, columns) AS (
    VALUES ('encounters', ['patient_id', 'organization_id', 'payer_id']),
        ('procedure_lines', ['patient_id', 'encounter_id']), ('observations', ['patient_id', 'encounter_id']),
        ('claim_lines', ['patient_id', 'encounter_id', 'coverage_id']), ('coverages', ['patient_id', 'payer_id'])
), used AS (
    SELECT table_name, ids IS NOT NULL AS is_row, unnest(columns) AS column_name, unnest(ids) AS id
    FROM links LEFT JOIN (
        SELECT 'encounters' AS table_name, [patient_id, organization_id, payer_id] AS ids FROM encounters
        UNION ALL SELECT 'procedure_lines', [patient_id, encounter_id] FROM procedure_lines
        UNION ALL SELECT 'observations', [patient_id, encounter_id] FROM observations
        UNION ALL SELECT 'claim_lines', [patient_id, encounter_id, coverage_id] FROM claim_lines
        UNION ALL SELECT 'coverages', [patient_id, payer_id] FROM coverages
    ) USING (table_name)
), defined AS (
    SELECT 'patient_id' AS column_name, patient_id AS id FROM patients
    UNION SELECT 'organization_id', organization_id FROM organizations
    UNION SELECT 'payer_id', payer_id FROM payers
    UNION SELECT 'encounter_id', encounter_id FROM encounters
    UNION SELECT 'coverage_id', coverage_id FROM coverages
)
SELECT table_name, u.column_name, count(*) FILTER (is_row) AS row_count,
    count(*) FILTER (is_row AND u.id IS NULL) AS null_rows,
    count(u.id) FILTER (d.id IS NULL) AS orphan_rows, count(DISTINCT u.id) FILTER (d.id IS NULL) AS orphan_keys
FROM used u LEFT JOIN defined d ON d.column_name = u.column_name AND d.id = u.id
GROUP BY ALL
