WITH RECURSIVE facts AS (
    SELECT code, patient_id FROM encounters
    UNION ALL SELECT code, patient_id FROM clinical_entries
    UNION ALL SELECT code, patient_id FROM observations
), above AS (
    SELECT DISTINCT code AS own, code FROM facts
    UNION
    SELECT own, parent_code FROM above JOIN concepts USING (code) WHERE parent_code IS NOT NULL
)
SELECT a.code, display, count(*) FILTER (a.code = own) AS direct_facts, count(*) AS facts,
       count(DISTINCT patient_id) AS patients
FROM above a JOIN facts f ON f.code = own LEFT JOIN concepts c ON c.code = a.code
GROUP BY a.code, display
