-- uses: coverage_rows
SELECT * EXCLUDE (encounter_class) FROM coverage_rows WHERE encounter_class = 'inpatient'
