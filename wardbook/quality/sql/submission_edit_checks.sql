-- uses: visits, people
SELECT encounter_id, rule_name, count(*) OVER (PARTITION BY encounter_id)::INT AS failures
FROM (
    SELECT encounter_id,
        p.patient_id IS NULL AS unknown_patient,
        o.organization_id IS NULL AS unknown_organization,
        y.payer_id IS NULL AS unknown_payer,
        start IS NULL AS bad_start,
        stop IS NULL AS bad_stop,
        stop < start AS stop_before_start,
        cost IS NULL OR cost < 0 AS bad_charge,
        cost >= 10000000 AS charge_capped,
        p.patient_id IS NOT NULL AND born IS NULL AS bad_birth,
        sex_code = 'U' AS bad_sex,
        start_day < born AS before_birth,
        start_day > died AS after_death
    FROM visits v
    LEFT JOIN people p ON p.patient_id = v.patient_id
    LEFT JOIN organizations o ON o.organization_id = v.organization_id
    LEFT JOIN payers y ON y.payer_id = v.payer_id
    WHERE encounter_class = 'inpatient'
) UNPIVOT (fails FOR rule_name IN (COLUMNS(* EXCLUDE (encounter_id))))
WHERE fails
