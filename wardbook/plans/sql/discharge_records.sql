-- The rows of each release of the discharge file as text.
-- uses: discharge_cells
SELECT release, encounter_id, coverage_id,
    min(text) FILTER (with_draws) AS record, min(text) FILTER (NOT with_draws) AS undrawn
FROM (SELECT *, array_to_string(list_transform(cells, lambda cell: coalesce(cell, '')), '|') AS text
    FROM discharge_cells)
GROUP BY ALL
