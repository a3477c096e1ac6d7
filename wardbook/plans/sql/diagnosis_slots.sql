-- uses: mapped_diagnoses
SELECT encounter_id, coverage_id, slot, icd_code, poa FROM mapped_diagnoses WHERE slot < 25
