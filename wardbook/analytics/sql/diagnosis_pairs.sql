WITH members AS (
    SELECT encounter_id, diagnosis_code AS code, count(*) OVER (PARTITION BY diagnosis_code) AS sets
    FROM claim_lines WHERE encounter_id IS NOT NULL AND diagnosis_code IS NOT NULL
    GROUP BY encounter_id, diagnosis_code
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS together, a.sets AS count_a, b.sets AS count_b,
    count(*) * (SELECT count(DISTINCT encounter_id) FROM members) / (a.sets * b.sets) AS lift
FROM members a JOIN members b ON a.encounter_id = b.encounter_id AND a.code < b.code
GROUP BY a.code, b.code, a.sets, b.sets HAVING count(*) >= 5
