WITH loaded AS (
    SELECT *, CASE WHEN start_ts < TIMESTAMPTZ '2024-01-01 00:00:00Z' THEN 1 ELSE 2 END AS load_no
    FROM clinical_entries
), first_of_patient AS (
    SELECT * FROM loaded QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY load_no, entry_id) = 1
), first_of_code AS (
    SELECT * FROM loaded QUALIFY row_number() OVER (PARTITION BY code ORDER BY load_no, entry_id) = 1
)
SELECT entry_id, load_no, patient_key, concept_key, concept_name
FROM loaded
JOIN (SELECT patient_id, row_number() OVER (ORDER BY load_no, entry_id) AS patient_key
      FROM first_of_patient) USING (patient_id)
JOIN (SELECT code, description AS concept_name, row_number() OVER (ORDER BY load_no, entry_id) AS concept_key
      FROM first_of_code) USING (code)
