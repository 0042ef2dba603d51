SELECT p.patient_id,
       (SELECT count(*) FROM encounters e WHERE e.patient_id = p.patient_id) AS encounters,
       (SELECT count(DISTINCT organization_id) FROM encounters e WHERE e.patient_id = p.patient_id) AS providers,
       (SELECT count(*) FROM observations o WHERE o.patient_id = p.patient_id) AS observations,
       count(*) FILTER (kind = 'condition') AS conditions,
       count(*) FILTER (kind = 'allergy') AS allergies,
       count(*) FILTER (kind = 'procedure') AS procedures,
       count(*) FILTER (kind = 'medication') AS medications,
       count(*) FILTER (kind = 'immunization') AS immunizations,
       count(*) FILTER (kind = 'careplan') AS careplans,
       count(*) FILTER (kind = 'imaging') AS imaging,
       count(*) FILTER (kind = 'device') AS devices,
       count(*) FILTER (kind = 'supply') AS supplies
FROM patients p LEFT JOIN clinical_entries c ON c.patient_id = p.patient_id
GROUP BY p.patient_id
