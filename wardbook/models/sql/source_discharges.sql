-- The twelve fields from which synthetic discharges are learned.
-- uses: abstract_coverage_rows, visits, patient_demographics, encounter_ages, encounter_facility, encounter_payer
-- uses: delivery_drg
SELECT coalesce(nullif(COLUMNS(* EXCLUDE (los, charge)), ''), 'UNKNOWN'), los, charge
FROM (
    SELECT oshpd_id, patcnty, year(stop)::VARCHAR AS dsch_yr, sex, agecatdsch10, race1, ethncty, pay_cat, diag_p, msdrg,
        los, charge
    FROM abstract_coverage_rows JOIN visits USING (encounter_id) JOIN patient_demographics USING (patient_id)
    JOIN encounter_ages USING (encounter_id) JOIN encounter_facility USING (encounter_id)
    JOIN encounter_payer USING (encounter_id) LEFT JOIN delivery_drg USING (encounter_id)
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY coverage_id) = 1
)
