-- uses: numbered_releases
SELECT * EXCLUDE (release) FROM numbered_releases WHERE release = 'inpatient'
