-- Transfers counted per pair of hospitals.
-- uses: stays
SELECT source, organization_id AS target, count(*) AS weight
FROM (
    SELECT *, lag(organization_id) OVER history AS source, lag(stop) OVER history AS previous_stop
    FROM stays WHERE patient_id IS NOT NULL
    WINDOW history AS (PARTITION BY patient_id ORDER BY start, encounter_id)
)
WHERE start BETWEEN previous_stop AND previous_stop + INTERVAL 24 HOURS AND source <> organization_id
GROUP BY ALL
