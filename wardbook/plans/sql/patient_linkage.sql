WITH RECURSIVE identities AS (
    SELECT patient_id, kind, number
    FROM (SELECT patient_id, replace(ssn, '-', '') AS ssn, drivers, passport FROM patients)
    UNPIVOT (number FOR kind IN (ssn, drivers, passport))
    WHERE number <> '' AND NOT (kind = 'ssn' AND number IN ('999999999', '000000001'))
), reached(patient_id, other_id) AS (
    SELECT patient_id, patient_id FROM patients
    UNION
    SELECT r.patient_id, b.patient_id
    FROM reached r JOIN identities a ON a.patient_id = r.other_id JOIN identities b USING (kind, number)
)
SELECT patient_id, min(other_id) AS person_id, count(*) AS registrations FROM reached GROUP BY patient_id
