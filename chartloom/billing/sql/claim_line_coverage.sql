WITH coverage AS ${coverage_periods}, billed AS (
    SELECT 'E:' || encounter_id AS claim_id, 1 AS line_no, patient_id, start_ts AS claim_ts,
           'encounter' AS kind, lower(encounter_class) AS service, base_cost
    FROM encounters
    UNION ALL
    SELECT 'E:' || encounter_id, 1 + row_number() OVER (PARTITION BY encounter_id ORDER BY c.start_ts, entry_id),
           e.patient_id, e.start_ts, kind, c.code, c.base_cost
    FROM clinical_entries c JOIN encounters e USING (encounter_id) WHERE kind IN ('procedure', 'immunization')
    UNION ALL
    SELECT 'M:' || entry_id, 1, patient_id, start_ts, kind, code, base_cost
    FROM clinical_entries WHERE kind = 'medication'
)
SELECT claim_id, line_no::INT AS line_no, patient_id, claim_ts, kind, service,
       (CASE WHEN base_cost > 0 THEN base_cost ELSE 0 END)::DECIMAL(18, 2) AS cost,
       period_no, payer_id, secondary_payer_id
FROM billed LEFT JOIN coverage USING (patient_id)
QUALIFY row_number() OVER (PARTITION BY claim_id, line_no
                           ORDER BY (start_ts <= claim_ts AND claim_ts < stop_ts) DESC, period_no DESC) = 1
