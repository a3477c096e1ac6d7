-- Each known patient's encounters by class, and their cost.
-- uses: visits
SELECT patient_id, count(*) FILTER (encounter_class = 'inpatient') AS inpatient_count,
    count(*) FILTER (encounter_class = 'emergency') AS emergency_count,
    count(*) - inpatient_count - emergency_count AS other_count,
    coalesce(sum(cost) FILTER (cost > 0), 0)::DECIMAL(24, 2) AS total_cost
FROM visits JOIN patients USING (patient_id)
GROUP BY patient_id
