WITH bundles AS (
    SELECT file_path, run_id,
           row_number() OVER (PARTITION BY run_id ORDER BY file_path) AS bundle_no,
           count(*) OVER (PARTITION BY run_id) AS n
    FROM bundle_files
    WHERE file_name LIKE '%.json' AND file_name NOT LIKE 'practitioner%' AND file_name NOT LIKE 'hospital%'
)
SELECT file_path, run_id, bundle_no,
       CASE WHEN bundle_no <= (n * 50 + 50) // 100 THEN 'Surrey'
            WHEN bundle_no <= (n * 50 + 50) // 100 + (n * 25 + 50) // 100 THEN 'New Westminster'
            ELSE 'Coquitlam' END AS city
FROM bundles
