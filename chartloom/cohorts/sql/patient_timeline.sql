WITH records AS (
    SELECT patient_id, start_ts AS occurred_at, 'encounter' AS kind, code, encounter_id FROM encounters
    UNION ALL SELECT patient_id, start_ts, kind, code, encounter_id FROM clinical_entries
    UNION ALL SELECT patient_id, observed_at, 'observation', code, encounter_id FROM observations
)
SELECT patient_id,
       row_number() OVER (PARTITION BY patient_id
                          ORDER BY occurred_at DESC, kind, code, encounter_id NULLS LAST) AS position,
       occurred_at, kind, code, encounter_id
FROM records WHERE occurred_at <= DATE '2026-01-01'
