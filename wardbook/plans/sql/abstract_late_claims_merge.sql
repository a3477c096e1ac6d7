-- uses: visits, current_map, mapped_diagnoses, received_claim_lines
WITH versions AS (
    SELECT is_after, v.encounter_id, d.coverage_id,
        coalesce(arg_min(d.icd_code, d.line_no), min(reason.icd_code), '') AS diag_p,
        least(count(d.line_no), 25)::INT AS diagnosis_count
    FROM (SELECT *, unnest([false, true]) AS is_after FROM visits) v
    LEFT JOIN current_map reason ON reason.diagnosis_code = v.reason_code
    LEFT JOIN (SELECT m.*, received_day FROM mapped_diagnoses m JOIN received_claim_lines USING (line_no)) d
        ON d.encounter_id = v.encounter_id AND (is_after OR received_day < DATE '2023-01-01')
    WHERE encounter_class = 'inpatient' AND patient_id IN (SELECT patient_id FROM patients)
    GROUP BY is_after, v.encounter_id, d.coverage_id
)
SELECT encounter_id, coverage_id,
    CASE WHEN bool_and(is_after) THEN 'inserted' WHEN NOT bool_or(is_after) THEN 'deleted'
        WHEN count(DISTINCT (v.diag_p, v.diagnosis_count)) > 1 THEN 'updated' ELSE 'unchanged' END AS change_kind,
    min(v.diag_p) FILTER (is_after) AS diag_p, min(v.diagnosis_count) FILTER (is_after) AS diagnosis_count
FROM versions v
GROUP BY encounter_id, coverage_id
