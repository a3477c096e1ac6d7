-- uses: visits, delivery_drg, reported_procedures
SELECT v.encounter_id, v.patient_id, start_day AS delivery_date,
    CASE f.code WHEN '65200003' THEN 'coil' WHEN '169553002' THEN 'implant' END AS device,
    (done::DATE - start_day)::INT AS days_after,
    CASE WHEN days_after <= 3 THEN 'immediate' WHEN days_after <= 60 THEN 'later' ELSE 'none' END AS timing
FROM visits v JOIN delivery_drg USING (encounter_id)
LEFT JOIN reported_procedures f
    ON f.patient_id = v.patient_id AND f.code IN ('65200003', '169553002') AND done::DATE BETWEEN start_day
        AND start_day + 60
WHERE v.patient_id IS NOT NULL AND start IS NOT NULL AND msdrg IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY v.encounter_id ORDER BY done, line_no) = 1
