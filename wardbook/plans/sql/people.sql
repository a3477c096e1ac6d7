-- Patients with their valid dates of birth and death.
SELECT *,
    CASE WHEN regexp_full_match(birth_date, '\d{4}-\d\d-\d\d') THEN try_cast(birth_date AS DATE) END AS born,
    CASE WHEN regexp_full_match(death_date, '\d{4}-\d\d-\d\d') THEN try_cast(death_date AS DATE) END AS died,
    replace(coalesce(ssn, '000000001'), '-', '') AS bare_ssn,
    CASE WHEN gender IN ('F', 'M') THEN gender ELSE 'U' END AS sex_code
FROM patients
