-- uses: visits
WITH lines AS (
    SELECT encounter_id, claim_id,
        CASE WHEN regexp_full_match(submitted_amount, '-?\d{1,12}(\.\d\d?)?')
            THEN try_cast(submitted_amount AS DECIMAL(14, 2)) END AS amount
    FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM claim_lines)
)
SELECT encounter_id, cost::DECIMAL(24, 2) AS total_cost, count(claim_id) AS line_count,
    coalesce(sum(amount), 0)::DECIMAL(24, 2) AS claimed, (claimed - cost)::DECIMAL(24, 2) AS difference,
    CASE WHEN line_count = 0 THEN 'no_claim' WHEN cost IS NULL THEN 'bad_cost'
        WHEN count(amount) < line_count THEN 'bad_amount' WHEN difference = 0 THEN 'match'
        WHEN difference > 0 THEN 'over' ELSE 'under' END AS outcome
FROM visits LEFT JOIN lines USING (encounter_id)
GROUP BY encounter_id, cost
