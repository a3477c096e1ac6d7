-- Procedure lines with their valid time, their reported code and their place in the encounter.
SELECT *,
    row_number() OVER (PARTITION BY encounter_id ORDER BY line_no)::INT - 1 AS slot,
    CASE code
        WHEN '65200003' THEN CASE WHEN percent < 99 THEN '0UH97HZ' ELSE '0UH98HZ' END
        WHEN '169553002' THEN CASE WHEN percent < 10 THEN '0JHD3HZ' ELSE '0JHF3HZ' END
        ELSE code
    END AS reported_code
FROM (
    SELECT *, ('0x' || left(md5(line_no || ':procedure'), 12))::BIGINT % 100 AS percent,
        CASE WHEN regexp_full_match(start_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(start_time, '%Y-%m-%dT%H:%M:%SZ') END AS done
    FROM procedure_lines
)
