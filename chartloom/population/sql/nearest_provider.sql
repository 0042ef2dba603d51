WITH needs AS (
    SELECT *, coalesce(list_contains(flags, 'veteran'), false) AS veteran, unnest(['wellness', 'emergency']) AS service
    FROM patients
), options AS (
    SELECT patient_id, service, organization_id,
           sqrt((p.lat - o.lat) * (p.lat - o.lat) + (p.lon - o.lon) * (p.lon - o.lon)) AS distance
    FROM needs p JOIN organizations o ON list_contains(o.services, service)
    WHERE distance <= 32
      AND CASE restricted_to WHEN 'veteran' THEN veteran WHEN 'native' THEN race = 'native' ELSE true END
      AND (service != 'wellness' OR NOT veteran OR restricted_to = 'veteran')
)
SELECT patient_id, service, organization_id, distance
FROM needs LEFT JOIN options USING (patient_id, service)
QUALIFY row_number() OVER (PARTITION BY patient_id, service ORDER BY distance, organization_id) = 1
