-- The source codes whose last line in the diagnosis map has a reporting code.
SELECT ltrim(source_code, ' ') AS diagnosis_code, ltrim(icd_code, ' ') AS icd_code
FROM diagnosis_map
QUALIFY line_no = max(line_no) OVER (PARTITION BY ltrim(source_code, ' ')) AND ltrim(diagnosis_map.icd_code, ' ') <> ''
