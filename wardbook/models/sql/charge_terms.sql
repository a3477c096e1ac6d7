-- The outcome and the terms of the charge regression, per stay.
-- uses: stays, people, delivery_drg
SELECT ln(cost) AS log_cost, ln(1 + los) AS log_los, ln(1 + coalesce(procedure_count, 0)) AS log_procedures,
    (start_day - born) / 3652.5 AS age_decades
FROM stays JOIN people USING (patient_id) LEFT JOIN delivery_drg USING (encounter_id)
WHERE cost > 0 AND born <= start_day
