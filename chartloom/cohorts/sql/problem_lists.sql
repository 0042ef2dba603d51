WITH carried AS (
    SELECT DISTINCT e.encounter_id, c.kind, c.code
    FROM encounters e
    JOIN clinical_entries c ON c.patient_id = e.patient_id
    JOIN encounters earlier ON earlier.encounter_id = c.encounter_id
    WHERE earlier.start_ts < e.start_ts AND earlier.stop_ts < e.start_ts
      AND (c.stop_ts IS NULL OR c.stop_ts > e.start_ts)
)
SELECT encounter_id,
       coalesce(string_agg(c.code, ',' ORDER BY c.code) FILTER (kind = 'allergy'), '') AS allergies,
       coalesce(string_agg(c.code, ',' ORDER BY c.code) FILTER (kind = 'condition'), '') AS conditions,
       coalesce(string_agg(c.code, ',' ORDER BY c.code) FILTER (kind = 'medication'), '') AS medications,
       coalesce(string_agg(c.code, ',' ORDER BY c.code) FILTER (kind = 'procedure'), '') AS procedures
FROM encounters LEFT JOIN carried c USING (encounter_id)
GROUP BY encounter_id
