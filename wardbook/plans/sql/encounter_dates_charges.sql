-- uses: visit_dates_charges
SELECT * EXCLUDE (encounter_class) FROM visit_dates_charges WHERE encounter_class = 'inpatient'
