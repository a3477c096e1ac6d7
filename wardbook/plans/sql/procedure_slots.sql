-- uses: visits, reported_procedures
SELECT encounter_id, slot, p.code AS source_code, reported_code AS code,
    strftime(done, '%Y%m%d') AS proc_date, (done::DATE - start_day)::INT AS proc_days
FROM reported_procedures p JOIN visits USING (encounter_id)
WHERE encounter_class = 'inpatient' AND slot < 25
