SELECT column_name, key_value, count(*) AS line_estimate, (SELECT count(*) FROM claim_lines) AS total_lines
FROM claim_lines UNPIVOT (key_value FOR column_name IN (encounter_id, patient_id, coverage_id, diagnosis_code))
GROUP BY column_name, key_value
HAVING count(*) * 100 >= (SELECT count(*) FROM claim_lines)
