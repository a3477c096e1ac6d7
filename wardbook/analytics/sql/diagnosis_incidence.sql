-- uses: continuous_enrollment, current_map
WITH onsets AS (
    SELECT patient_id, left(icd_code, 3) AS category, min(year(try_cast(service_date AS DATE))) AS onset
    FROM claim_lines JOIN current_map USING (diagnosis_code)
    WHERE regexp_full_match(service_date, '\d{4}-\d\d-\d\d')
    GROUP BY ALL
), members AS (
    SELECT patient_id, report_year::INT AS report_year, count(*) OVER (PARTITION BY report_year) AS population
    FROM (SELECT *, unnest(generate_series(year(spell_start), year(spell_end))) AS report_year FROM continuous_enrollment)
    WHERE spell_start <= make_date(report_year - 1, 1, 1) AND spell_end >= make_date(report_year, 12, 31)
), cases AS (
    SELECT report_year, category, population, count(*) AS prevalent, count(*) FILTER (onset = report_year) AS incident
    FROM members JOIN onsets USING (patient_id)
    WHERE onset <= report_year
    GROUP BY ALL
)
SELECT *, population - prevalent + incident AS at_risk, prevalent / population AS prevalence,
    incident / nullif(at_risk, 0) AS incidence
FROM cases
