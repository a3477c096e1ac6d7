-- uses: visits, encounter_payer
WITH mix AS (
    SELECT dsch_yr, qtr_dsch, category, count(*) AS discharges, coalesce(sum(cost), 0)::DECIMAL(24, 2) AS total_cost,
        count(*) / sum(count(*)) OVER (PARTITION BY dsch_yr, qtr_dsch) AS quarter_share
    FROM (
        SELECT year(stop)::INT AS dsch_yr, quarter(stop)::INT AS qtr_dsch,
            coalesce(pay_cat_plain, 'UNKNOWN') AS category, cost
        FROM visits JOIN encounter_payer USING (encounter_id)
        WHERE encounter_class = 'inpatient' AND stop IS NOT NULL
    )
    GROUP BY dsch_yr, qtr_dsch, category
)
SELECT m.*, p.quarter_share AS prior_year_share
FROM mix m LEFT JOIN mix p ON p.dsch_yr = m.dsch_yr - 1 AND p.qtr_dsch = m.qtr_dsch AND p.category = m.category
