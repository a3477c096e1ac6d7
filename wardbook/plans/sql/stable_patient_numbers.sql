-- uses: people
SELECT patient_id, ssn, 100000000000 + dense_rank() OVER (ORDER BY first_patient) AS pat_id, sharing
FROM (
    SELECT patient_id, bare_ssn AS ssn, min(patient_id) OVER same AS first_patient, count(*) OVER same AS sharing
    FROM people WINDOW same AS (PARTITION BY bare_ssn)
)
