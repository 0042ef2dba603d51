WITH care AS (
    SELECT * FROM encounters WHERE organization_id IN (SELECT organization_id FROM organizations)
), listed AS (
    SELECT 'Organization' AS resource_type, organization_id AS resource_id, organization_id, count(*) AS encounters
    FROM care GROUP BY organization_id
    UNION ALL
    SELECT 'Practitioner', clinician_id,
           (SELECT organization_id FROM care WHERE clinician_id = c.clinician_id
            GROUP BY organization_id ORDER BY count(*) DESC, organization_id LIMIT 1),
           count(*)
    FROM care c WHERE clinician_id IS NOT NULL GROUP BY clinician_id
)
SELECT resource_type, resource_id, organization_id, org_name, city, encounters
FROM listed JOIN organizations USING (organization_id)
