-- uses: submission_values
SELECT encounter_id, coverage_id,
    string_agg(padded, '' ORDER BY field_no) FILTER (with_draws) AS record,
    string_agg(padded, '' ORDER BY field_no) FILTER (NOT with_draws) AS undrawn
FROM (
    SELECT *, regexp_replace(left(cell, width), '[\r\n]', ' ', 'g') AS cut,
        CASE WHEN field_name IN ('charge', 'pay_plan') THEN lpad(cut, width, ' ') ELSE rpad(cut,
            width, ' ') END AS padded
    FROM submission_values
)
GROUP BY ALL
