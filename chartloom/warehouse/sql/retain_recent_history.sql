WITH records AS (
    SELECT 'encounter' AS kind, NULL::BIGINT AS entry_id, encounter_id, patient_id, code, start_ts, stop_ts
    FROM encounters
    UNION ALL SELECT 'observation', NULL, encounter_id, patient_id, code, observed_at, NULL FROM observations
    UNION ALL SELECT kind, entry_id, encounter_id, patient_id, code, start_ts, stop_ts FROM clinical_entries
), judged AS (
    SELECT *, TIMESTAMPTZ '2026-01-01 00:00:00Z' AS today,
           start_ts > today - INTERVAL 3650 DAY AND start_ts <= today AS starts_lately,
           coalesce(stop_ts > today - INTERVAL 3650 DAY, false) AS stops_lately,
           kind IN ('imaging', 'device', 'supply') AS exempt
    FROM records
), staying AS (
    SELECT * FROM judged j
    WHERE NOT exempt AND (
        starts_lately OR stops_lately
        OR (kind = 'observation' AND code = '69453-9' AND start_ts <= today)
        OR (kind = 'encounter' AND code = '308646001' AND start_ts <= today)
        OR (kind IN ('condition', 'allergy', 'medication', 'careplan') AND EXISTS (
            SELECT 1 FROM clinical_entries c
            WHERE c.patient_id = j.patient_id AND c.kind = j.kind AND c.code = j.code AND c.stop_ts IS NULL)))
), kept AS (
    SELECT * FROM staying WHERE kind != 'encounter'
    UNION ALL
    SELECT * FROM judged j
    WHERE (kind = 'encounter' OR exempt)
      AND (EXISTS (SELECT 1 FROM staying s WHERE s.encounter_id = j.encounter_id)
           OR NOT EXISTS (SELECT 1 FROM encounters e WHERE e.encounter_id = j.encounter_id))
)
SELECT kind, entry_id, encounter_id, patient_id, code, start_ts,
       CASE WHEN NOT exempt AND NOT starts_lately AND stop_ts > today THEN NULL ELSE stop_ts END AS stop_ts
FROM kept
