-- One row for each field of each inpatient row of the submission.
-- uses: submission_cells, submission_fields
SELECT *
FROM (
    SELECT encounter_id, coverage_id, with_draws, unnest(range(1, 155)) AS field_no, unnest(cells) AS cell
    FROM submission_cells WHERE encounter_class = 'inpatient'
) JOIN submission_fields USING (field_no)
