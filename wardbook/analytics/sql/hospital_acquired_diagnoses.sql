-- uses: visits
WITH diagnoses AS (
    SELECT organization_id, encounter_id, diagnosis_code,
        count(*) FILTER (present_on_admission = 'N') > 0
            AND count(*) FILTER (present_on_admission = 'Y') = 0 AS acquired
    FROM visits JOIN claim_lines USING (encounter_id)
    WHERE encounter_class = 'inpatient' AND organization_id IS NOT NULL AND diagnosis_code IS NOT NULL
    GROUP BY ALL
)
SELECT organization_id, count(DISTINCT encounter_id) AS stays,
    count(DISTINCT encounter_id) FILTER (acquired) AS acquired_stays, acquired_stays / stays AS acquired_rate,
    first(diagnosis_code ORDER BY times DESC, diagnosis_code) FILTER (acquired) AS top_code
FROM (SELECT *, count(*) FILTER (acquired) OVER (PARTITION BY organization_id, diagnosis_code) AS times FROM diagnoses)
GROUP BY organization_id
