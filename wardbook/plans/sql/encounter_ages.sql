-- uses: visit_ages
SELECT * EXCLUDE (encounter_class) FROM visit_ages WHERE encounter_class = 'inpatient'
