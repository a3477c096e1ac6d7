-- The last line of each coverage, with its valid dates and its number of lines.
SELECT *, count(*) OVER (PARTITION BY coverage_id) AS statements,
    CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') THEN try_cast(start_date AS DATE) END AS first_day,
    CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') THEN try_cast(end_date AS DATE) END AS last_day
FROM coverages
QUALIFY line_no = max(line_no) OVER (PARTITION BY coverage_id)
