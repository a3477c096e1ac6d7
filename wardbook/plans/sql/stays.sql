-- Inpatient encounters whose times are valid and in order.
-- uses: visits
SELECT * FROM visits WHERE encounter_class = 'inpatient' AND stop >= start
