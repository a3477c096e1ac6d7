-- uses: discharge_records
SELECT * EXCLUDE (release) FROM discharge_records WHERE release = 'inpatient'
