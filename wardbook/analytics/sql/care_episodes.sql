-- uses: stays
WITH marked AS (
    SELECT *, coalesce(start > INTERVAL 24 HOURS + max(stop) OVER (
        PARTITION BY patient_id ORDER BY start, encounter_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM stays WHERE patient_id IS NOT NULL
)
SELECT patient_id, episode_no, min(encounter_id) FILTER (opens) AS first_encounter_id,
    min(start) AS episode_start, max(stop) AS episode_stop, count(*) AS stays,
    count(DISTINCT organization_id) AS hospital_count, coalesce(sum(cost), 0)::DECIMAL(24, 2) AS total_cost
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY patient_id ORDER BY start, encounter_id)::INT AS episode_no
    FROM marked)
GROUP BY ALL
