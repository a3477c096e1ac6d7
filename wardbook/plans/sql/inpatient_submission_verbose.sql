-- uses: submission_cells
SELECT encounter_id, coverage_id,
    min(array_to_string(verbose_cells, '|')) FILTER (with_draws) AS record,
    min(array_to_string(verbose_cells, '|')) FILTER (NOT with_draws) AS undrawn
FROM submission_cells WHERE encounter_class = 'emergency'
GROUP BY ALL
