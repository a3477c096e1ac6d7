-- uses: visits, abstract_coverage_rows
SELECT diag_p, count(*) AS stays, avg(los) AS mean_los,
    list(los ORDER BY los)[(count(*) + 1) // 2] AS median_los,
        list(los ORDER BY los)[(9 * count(*) + 9) // 10] AS p90_los,
    max(los) AS max_los, sum(charge)::BIGINT AS total_charge
FROM (SELECT encounter_id, first(diag_p ORDER BY coverage_id) AS diag_p FROM abstract_coverage_rows GROUP BY ALL)
JOIN visits USING (encounter_id)
WHERE los >= 0
GROUP BY diag_p
