WITH options AS (
    SELECT patient_id, organization_id, coalesce(quality, 0) AS quality,
           sqrt((p.lat - o.lat) * (p.lat - o.lat) + (p.lon - o.lon) * (p.lon - o.lon)) AS distance
    FROM patients p JOIN organizations o ON list_contains(o.services, 'emergency')
    WHERE distance <= 32
      AND CASE restricted_to WHEN 'veteran' THEN list_contains(flags, 'veteran') WHEN 'native' THEN race = 'native'
               ELSE true END
), closest AS (
    SELECT patient_id, min(distance) AS nearest FROM options GROUP BY patient_id
), within_radius AS (
    SELECT *, list_min([pow(2, step) FOR step IN range(-3, 6) IF nearest <= pow(2, step)]) AS radius
    FROM options JOIN closest USING (patient_id)
    WHERE distance <= radius
)
SELECT patient_id, radius, organization_id, quality, distance
FROM patients LEFT JOIN within_radius USING (patient_id)
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY quality DESC, distance, organization_id) = 1
