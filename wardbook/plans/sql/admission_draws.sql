-- uses: visits, drawn_admissions
SELECT encounter_id, drawn_admissions.* EXCLUDE (draw_key)
FROM visits JOIN drawn_admissions ON draw_key = encounter_id
WHERE encounter_class = 'inpatient'
