-- uses: visits, patient_demographics, encounter_facility
SELECT patcnty, oshpd_id9, discharges, market_share,
    rank() OVER (PARTITION BY patcnty ORDER BY discharges DESC)::INT AS place,
    sum(market_share * market_share) OVER (PARTITION BY patcnty) AS concentration,
    discharges / sum(discharges) OVER (PARTITION BY oshpd_id9) AS dependence
FROM (
    SELECT patcnty, oshpd_id9, count(*) AS discharges,
        count(*) / sum(count(*)) OVER (PARTITION BY patcnty) AS market_share
    FROM visits JOIN patient_demographics USING (patient_id) JOIN encounter_facility USING (encounter_id)
    WHERE encounter_class = 'inpatient' AND oshpd_id9 <> ''
    GROUP BY patcnty, oshpd_id9
)
