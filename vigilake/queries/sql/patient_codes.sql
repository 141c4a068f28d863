SELECT * EXCLUDE (patient_row) FROM numbered_patient_codes
