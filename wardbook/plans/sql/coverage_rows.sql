-- The abstract rows of encounters of every class.
-- uses: visits, mapped_diagnoses, current_map, current_coverages, encounter_payer
SELECT v.encounter_id, d.coverage_id, encounter_class, coalesce(d.icd_code, reason.icd_code, '') AS diag_p,
    poa AS poa_p,
    CASE WHEN pay_cat IN ('07', '08', '09') THEN '0' WHEN c.coverage_id IS NULL THEN NULL
        WHEN plan_type = 'HMO' THEN '1' WHEN plan_type IN ('PPO', 'EPO', 'POS') THEN '2' ELSE '-' END AS pay_type,
    CASE WHEN pay_type IN ('0', '2', '3') THEN '0000' ELSE plan_code END AS pay_plan
FROM visits v
JOIN encounter_payer USING (encounter_id)
LEFT JOIN mapped_diagnoses d ON d.encounter_id = v.encounter_id AND slot = 0
LEFT JOIN current_coverages c ON c.coverage_id = d.coverage_id
LEFT JOIN current_map reason ON reason.diagnosis_code = v.reason_code
WHERE v.patient_id IN (SELECT patient_id FROM patients)
