-- uses: current_coverages, visits
WITH member_months AS (
    SELECT DISTINCT patient_id, payer_id,
        unnest(generate_series(date_trunc('month', first_day), final_day, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT *, least(last_day, DATE '2023-12-31') AS final_day FROM current_coverages)
    WHERE patient_id IS NOT NULL AND payer_id IS NOT NULL AND (end_date IS NULL OR last_day IS NOT NULL)
        AND final_day >= first_day
), billed AS (
    SELECT *, date_trunc('month', start_day)::DATE AS month_start,
        CASE WHEN cost IS NOT NULL AND regexp_full_match(payer_coverage, '-?\d{1,12}(\.\d\d?)?')
            THEN try_cast(payer_coverage AS DECIMAL(14, 2)) END AS covered
    FROM visits
)
SELECT payer_id, year(month_start)::INT AS report_year, count(DISTINCT patient_id) AS members,
    count(DISTINCT (patient_id, month_start)) AS member_months, count(encounter_id) AS encounter_count,
    count(*) FILTER (encounter_class = 'inpatient') AS admissions,
    coalesce(sum(covered), 0)::DECIMAL(24, 2) AS amount_covered,
    coalesce(sum(cost - covered), 0)::DECIMAL(24, 2) AS amount_uncovered,
    amount_covered::DOUBLE / count(DISTINCT (patient_id, month_start)) AS covered_per_month,
    12000 * admissions / count(DISTINCT (patient_id, month_start)) AS admissions_per_1000
FROM member_months LEFT JOIN billed USING (patient_id, payer_id, month_start)
GROUP BY payer_id, report_year
