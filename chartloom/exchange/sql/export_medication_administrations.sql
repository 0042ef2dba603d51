SELECT entry_id, 'given-' || entry_id AS resource_id, 'completed' AS status,
       'Patient/' || m.patient_id AS patient_ref, 'Encounter/' || encounter_id AS encounter_ref,
       m.start_ts AS administered_at, m.code, nullif(m.description, '') AS description, refills AS rate,
       'Condition/' || first_condition_id AS reason_ref
FROM clinical_entries m
JOIN encounters USING (encounter_id)
LEFT JOIN ${link_reasons} USING (entry_id)
WHERE kind = 'medication' AND lower(encounter_class) IN ('inpatient', 'emergency')
