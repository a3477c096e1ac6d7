-- The calendar and charge fields of encounters of every class.
-- uses: visits
SELECT encounter_id, encounter_class,
    strftime(start, '%m%d%Y') AS admtdate, ((dayofweek(start) + 1) % 7)::INT AS admtday,
    month(start)::INT AS admtmth, quarter(start)::INT AS qtr_adm, year(start)::INT AS admtyr,
    strftime(stop, '%m%d%Y') AS dschdate,
    month(stop)::INT AS mth_dsch, quarter(stop)::INT AS qtr_dsch, year(stop)::INT AS dsch_yr,
    los, CASE WHEN los < 1 THEN 1 ELSE los END AS los_adj, charge, charge AS charge_adj
FROM visits
