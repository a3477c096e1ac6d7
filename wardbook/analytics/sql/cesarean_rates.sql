-- uses: visits, delivery_drg
SELECT *, cesarean / deliveries AS cesarean_rate,
    sum(cesarean) OVER (PARTITION BY admtyr) / sum(deliveries) OVER (PARTITION BY admtyr) AS state_rate
FROM (
    SELECT organization_id, year(start)::INT AS admtyr, count(*) AS deliveries,
        count(*) FILTER (msdrg = '788') AS cesarean,
        count(*) FILTER (msdrg = '768') AS episiotomy, count(*) FILTER (msdrg = '807') AS other_births
    FROM visits JOIN delivery_drg USING (encounter_id)
    WHERE organization_id IS NOT NULL AND start IS NOT NULL AND msdrg IS NOT NULL
    GROUP BY ALL
)
