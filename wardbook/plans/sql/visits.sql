-- Distinct encounters with their valid times and cost.
SELECT *, start::DATE AS start_day, stop::DATE AS stop_day, (stop::DATE - start::DATE)::INT AS los,
    CASE WHEN cost IS NOT NULL THEN least(trunc(cost), 9999999)::BIGINT END AS charge
FROM (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(start_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(start_time, '%Y-%m-%dT%H:%M:%SZ') END AS start,
        CASE WHEN regexp_full_match(stop_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(stop_time, '%Y-%m-%dT%H:%M:%SZ') END AS stop,
        CASE WHEN regexp_full_match(total_claim_cost, '-?\d{1,12}(\.\d\d?)?')
            THEN try_cast(total_claim_cost AS DECIMAL(14, 2)) END AS cost
    FROM encounters
)
