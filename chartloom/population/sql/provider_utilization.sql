WITH visits AS (
    SELECT *, year(start_ts)::INT AS year,
           (SELECT count(*) FROM clinical_entries c
            WHERE c.encounter_id = e.encounter_id AND kind = 'procedure') AS done,
           (SELECT count(*) FROM clinical_entries c
            WHERE c.encounter_id = e.encounter_id AND kind = 'medication') AS drugs,
           (SELECT count(*) FROM observations o
            WHERE o.encounter_id = e.encounter_id AND category = 'laboratory') AS tests,
           (SELECT sum(base_cost) FROM clinical_entries c
            WHERE c.encounter_id = e.encounter_id AND kind IN ('procedure', 'immunization')) AS extras
    FROM encounters e WHERE organization_id IN (SELECT organization_id FROM organizations)
)
SELECT organization_id, year, count(*) AS encounters,
       count(*) FILTER (lower(encounter_class) = 'emergency') AS emergency,
       count(*) FILTER (lower(encounter_class) = 'inpatient') AS inpatient,
       count(*) FILTER (lower(encounter_class) = 'wellness') AS wellness,
       count(DISTINCT clinician_id) AS clinicians,
       sum(done)::BIGINT AS procedures, sum(drugs)::BIGINT AS prescriptions, sum(tests)::BIGINT AS labs,
       (coalesce(sum(base_cost), 0) + coalesce(sum(extras), 0))::DECIMAL(28, 2) AS revenue
FROM visits
GROUP BY GROUPING SETS ((organization_id, year), (organization_id))
