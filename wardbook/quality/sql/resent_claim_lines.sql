SELECT line_no, min(line_no) OVER same AS kept_line_no, claim_id, count(*) OVER same AS copies
FROM claim_lines
WINDOW same AS (
    PARTITION BY claim_id, claim_line, service_date, received_date, patient_id, encounter_id, coverage_id,
        claim_status, submitted_amount, diagnosis_code, diagnosis_description, present_on_admission
)
QUALIFY line_no > kept_line_no
