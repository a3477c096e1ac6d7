-- Mapped claim lines with their place in their encounter and coverage.
-- uses: current_map
SELECT encounter_id, coverage_id, line_no, icd_code, present_on_admission AS poa,
    row_number() OVER (PARTITION BY encounter_id, coverage_id ORDER BY line_no)::INT - 1 AS slot
FROM claim_lines JOIN current_map USING (diagnosis_code)
WHERE encounter_id IS NOT NULL AND coverage_id IS NOT NULL
