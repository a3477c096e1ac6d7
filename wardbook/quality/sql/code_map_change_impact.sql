WITH versions AS (
    SELECT ltrim(source_code, ' ') AS diagnosis_code, list(nullif(ltrim(icd_code, ' '), '') ORDER BY line_no) AS codes
    FROM diagnosis_map GROUP BY ALL
), principals AS (
    SELECT encounter_id, coverage_id,
        first(codes[1] ORDER BY line_no) FILTER (codes[1] IS NOT NULL) AS old_code,
        first(codes[-1] ORDER BY line_no) FILTER (codes[-1] IS NOT NULL) AS new_code,
        min(line_no) FILTER (codes[1] IS NOT NULL) = min(line_no) FILTER (codes[-1] IS NOT NULL) AS same_line
    FROM claim_lines JOIN versions USING (diagnosis_code)
    WHERE encounter_id IS NOT NULL AND coverage_id IS NOT NULL
    GROUP BY encounter_id, coverage_id
)
SELECT * EXCLUDE (same_line),
    CASE WHEN old_code IS NULL THEN 'gained' WHEN new_code IS NULL THEN 'lost'
        WHEN same_line THEN 'recoded' ELSE 'moved' END AS change_kind
FROM principals WHERE old_code IS DISTINCT FROM new_code
