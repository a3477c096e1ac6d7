-- uses: reportable_discharges
WITH counted AS (
    SELECT facility_id, report_year, sex, count(*) AS found
    FROM reportable_discharges WHERE report_year IS NOT NULL AND sex IN ('F', 'M') GROUP BY ALL
), scaled AS (
    SELECT facility_id, report_year, sex, coalesce(found, 0) AS observed, discharges AS published,
        discharges * sum(coalesce(found, 0)) FILTER (discharges IS NOT NULL) OVER whole_year
            / nullif(sum(discharges) OVER whole_year, 0) AS expected
    FROM counted FULL JOIN published_totals USING (facility_id, report_year, sex)
    WINDOW whole_year AS (PARTITION BY report_year)
)
SELECT *, observed / nullif(expected, 0) AS ratio FROM scaled
