WITH nights AS (
    SELECT *,
           unnest(generate_series(start_ts::DATE, least(stop_ts::DATE, DATE '2026-01-01'), INTERVAL 1 DAY)) AS midnight
    FROM encounters WHERE lower(encounter_class) = 'inpatient' AND organization_id IS NOT NULL
)
SELECT organization_id, midnight::DATE AS census_date, count(*) AS occupied,
       count(*) FILTER (stop_ts IS NULL) AS open_stays
FROM nights WHERE start_ts <= midnight AND (stop_ts IS NULL OR stop_ts > midnight)
GROUP BY organization_id, midnight
