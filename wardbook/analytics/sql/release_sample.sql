-- uses: reportable_discharges
WITH strata AS (
    SELECT facility_id, sex, published, count(*) AS candidates
    FROM reportable_discharges
    JOIN (SELECT facility_id, sex, sum(discharges) AS published
        FROM published_totals GROUP BY ALL) USING (facility_id, sex)
    WHERE published > 0 GROUP BY ALL
), quotas AS (
    SELECT facility_id, sex,
        ceil(least(15000, sum(candidates) OVER () // 2) * published / sum(published) OVER ())::BIGINT AS quota
    FROM strata
)
SELECT encounter_id, facility_id, sex, quota,
    row_number() OVER (PARTITION BY facility_id, sex ORDER BY left(md5(encounter_id || ':release'), 12), encounter_id)
        <= quota AS selected
FROM reportable_discharges JOIN quotas USING (facility_id, sex)
