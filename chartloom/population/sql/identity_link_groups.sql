WITH RECURSIVE holdings AS (
    SELECT patient_id, r.site, r.record_id FROM (SELECT patient_id, unnest(site_records) AS r FROM patients)
), reached AS (
    SELECT patient_id, patient_id AS other FROM patients
    UNION
    SELECT reached.patient_id, b.patient_id
    FROM reached
    JOIN holdings a ON a.patient_id = reached.other
    JOIN holdings b ON b.site = a.site AND b.record_id = a.record_id
)
SELECT patient_id, min(other) AS person_id, count(*) AS registrations FROM reached GROUP BY patient_id
