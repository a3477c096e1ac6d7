-- uses: stays, people, encounter_ages
SELECT organization_id, count(*) AS stays, sum(death)::BIGINT AS deaths, sum(rate) AS expected,
    deaths / nullif(expected, 0) AS ratio
FROM (
    SELECT organization_id, coalesce(died BETWEEN start_day AND stop_day + 30, false)::INT AS death,
        avg(death) OVER (PARTITION BY sex_code, agecatdsch10) AS rate
    FROM stays JOIN people USING (patient_id) JOIN encounter_ages USING (encounter_id)
    WHERE organization_id IS NOT NULL AND born IS NOT NULL
)
GROUP BY organization_id
