WITH facts AS (
    SELECT 'encounter' AS source, code, description FROM encounters
    UNION ALL SELECT kind, code, description FROM clinical_entries
    UNION ALL SELECT 'observation', code, description FROM observations
)
SELECT code,
       (SELECT description FROM facts d WHERE d.code = f.code AND description IS NOT NULL
        GROUP BY description ORDER BY count(*) DESC, description LIMIT 1) AS display,
       count(DISTINCT description) AS displays, string_agg(DISTINCT source, ',' ORDER BY source) AS sources,
       count(*) AS uses
FROM facts f GROUP BY code
