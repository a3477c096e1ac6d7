-- How the extracts are stored changes no record.
-- uses: discharge_abstract_csv
SELECT * FROM discharge_abstract_csv
