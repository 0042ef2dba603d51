WITH billable AS (
    SELECT 'encounter' AS kind, code FROM encounters
    UNION ALL SELECT kind, code FROM clinical_entries WHERE kind IN ('procedure', 'medication', 'immunization')
)
SELECT kind, code, count(*) AS uses, code IN (SELECT code FROM concepts) AS catalogued
FROM billable WHERE code NOT IN (SELECT code FROM concepts WHERE price IS NOT NULL)
GROUP BY kind, code
