-- uses: visits, delivery_drg
SELECT year(stop)::INT AS dsch_yr, coalesce(msdrg, '') AS delivery_group, count(*) AS discharges,
    avg(los) AS mean_los, sum(charge)::BIGINT AS total_charge
FROM visits JOIN patients USING (patient_id) LEFT JOIN delivery_drg USING (encounter_id)
WHERE encounter_class = 'inpatient'
GROUP BY ALL
