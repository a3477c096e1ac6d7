-- Inpatient encounters of known patients at registered facilities.
-- uses: visits, encounter_facility
SELECT encounter_id, oshpd_id9 AS facility_id, year(stop)::INT AS report_year, gender AS sex
FROM visits JOIN patients USING (patient_id) JOIN encounter_facility USING (encounter_id)
WHERE encounter_class = 'inpatient' AND oshpd_id9 <> ''
