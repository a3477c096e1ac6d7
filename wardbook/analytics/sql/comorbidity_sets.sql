WITH RECURSIVE members AS (
    SELECT DISTINCT patient_id, diagnosis_code AS code
    FROM claim_lines WHERE patient_id IS NOT NULL AND diagnosis_code IS NOT NULL
), singles AS (
    SELECT code, list(patient_id) AS holders, (SELECT count(DISTINCT patient_id) FROM members) AS patients
    FROM members GROUP BY code
), frequent AS (
    SELECT * FROM singles WHERE len(holders) >= greatest(10, patients / 50)
), combinations(codes, holders, patients) AS (
    SELECT [code], holders, patients FROM frequent
    UNION ALL
    SELECT list_append(c.codes, f.code), list_intersect(c.holders, f.holders) AS shared, c.patients
    FROM combinations c JOIN frequent f ON f.code > c.codes[-1]
    WHERE len(shared) >= greatest(10, c.patients / 50)
)
SELECT array_to_string(c.codes, ';') AS codes, len(c.codes)::INT AS code_count, len(holders) AS patient_count,
    len(holders) / patients AS support
FROM combinations c
