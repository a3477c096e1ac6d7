-- uses: submission_fields, submission_values
SELECT field_name, (1 + sum(width) OVER (ORDER BY field_no) - width)::INT AS first_position, width,
    coalesce(cut_values, 0) AS cut_values, coalesce(lost_chars, 0)::BIGINT AS lost_chars
FROM submission_fields LEFT JOIN (
    SELECT field_no, count(*) AS cut_values, sum(length(cell) - width) AS lost_chars
    FROM submission_values WHERE with_draws AND length(cell) > width GROUP BY field_no
) USING (field_no)
