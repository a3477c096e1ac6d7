-- uses: current_map
WITH described AS (
    SELECT diagnosis_code, list_distinct(regexp_extract_all(lower(diagnosis_description), '[\pL\pN]+')) AS words
    FROM claim_lines WHERE diagnosis_code IS NOT NULL AND diagnosis_description IS NOT NULL
    GROUP BY diagnosis_code, diagnosis_description
    QUALIFY row_number() OVER (PARTITION BY diagnosis_code ORDER BY count(*) DESC, diagnosis_description) = 1
), words AS (
    SELECT diagnosis_code, icd_code, len(words) AS size, unnest(words) AS word
    FROM described LEFT JOIN current_map USING (diagnosis_code)
), scored AS (
    SELECT u.diagnosis_code AS code, m.diagnosis_code AS similar_code, m.icd_code,
        count(*) / (u.size + m.size - count(*)) AS similarity
    FROM words u JOIN words m USING (word)
    WHERE u.icd_code IS NULL AND m.icd_code IS NOT NULL
    GROUP BY u.diagnosis_code, m.diagnosis_code, m.icd_code, u.size, m.size
)
SELECT code, row_number() OVER (PARTITION BY code ORDER BY similarity DESC, similar_code)::INT AS place,
    similar_code, icd_code, similarity
FROM scored WHERE similarity >= 0.4
QUALIFY place <= 3
