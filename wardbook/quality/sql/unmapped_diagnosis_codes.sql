-- uses: visits, current_map
WITH wordings AS (
    SELECT code, description, count(*) AS uses, count(*) FILTER (is_claim) AS claims
    FROM (
        SELECT diagnosis_code AS code, diagnosis_description AS description, true AS is_claim FROM claim_lines
        UNION ALL SELECT reason_code, reason_description, false FROM visits
    ) ANTI JOIN current_map ON diagnosis_code = code
    WHERE code IS NOT NULL
    GROUP BY ALL
)
SELECT code, sum(claims)::BIGINT AS claim_uses, sum(uses - claims)::BIGINT AS reason_uses,
    first(description ORDER BY uses DESC, description) FILTER (description IS NOT NULL) AS description,
    row_number() OVER ranking AS priority, sum(sum(uses)) OVER ranking / sum(sum(uses)) OVER () AS cumulative_share
FROM wordings GROUP BY code
WINDOW ranking AS (ORDER BY sum(uses) DESC, code)
