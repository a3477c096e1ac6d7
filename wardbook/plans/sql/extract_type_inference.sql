-- Holds for tables with at least one row; the job also reports the columns of empty tables.
WITH cells AS (
    SELECT 'patients' AS table_name, * FROM patients UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'encounters', * FROM encounters UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'observations', * FROM observations UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'organizations', * FROM organizations UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'payers', * FROM payers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'procedure_lines', * EXCLUDE (line_no)
        FROM procedure_lines UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'claim_lines', * EXCLUDE (line_no)
        FROM claim_lines UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'coverages', * EXCLUDE (line_no)
        FROM coverages UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
), sorted AS (
    SELECT *, CASE WHEN coalesce(cell, '') = '' THEN 'missing'
        WHEN regexp_full_match(cell, '-?(0|[1-9]\d{0,17})') THEN 'integer'
        WHEN regexp_full_match(cell, '-?(0|[1-9]\d{0,17})\.\d{1,18}') THEN 'decimal'
        WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND try_cast(cell AS DATE) IS NOT NULL THEN 'date'
        WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            AND try_strptime(cell, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL THEN 'time'
        ELSE 'text' END AS kind
    FROM cells
), profiles AS (
    SELECT table_name, column_name, list(DISTINCT kind ORDER BY kind) FILTER (kind <> 'missing') AS kinds,
        max(greatest(try_cast(cell AS BIGINT) + 1, -try_cast(cell AS BIGINT))) FILTER (kind = 'integer') AS reach,
        max(length(ltrim(split_part(cell, '.', 1), '-'))) AS digits, max(length(split_part(cell, '.', 2))) AS scale,
        count(*) FILTER (kind = 'missing') AS missing_count, count(*) FILTER (kind = 'integer') AS integer_count,
        count(*) FILTER (kind = 'decimal') AS decimal_count, count(*) FILTER (kind = 'date') AS date_count,
        count(*) FILTER (kind = 'time') AS time_count, count(*) FILTER (kind = 'text') AS text_count
    FROM sorted GROUP BY ALL
)
SELECT table_name, column_name,
    CASE WHEN kinds = ['integer'] THEN CASE WHEN reach <= 128 THEN 'tinyint' WHEN reach <= 32768 THEN 'smallint'
            WHEN reach <= 2147483648 THEN 'int' ELSE 'bigint' END
        WHEN kinds IN (['decimal'], ['decimal', 'integer']) THEN format('decimal({},{})', digits + scale, scale)
        WHEN kinds = ['date'] THEN 'date' WHEN kinds = ['time'] THEN 'timestamp' ELSE 'string' END AS inferred_type,
    COLUMNS('_count$')
FROM profiles
