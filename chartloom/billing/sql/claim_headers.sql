WITH stated AS (
    SELECT e.*, birth_date,
           (if(reason_code IS NULL, [], [reason_code])
            || coalesce((SELECT list(c.code ORDER BY c.start_ts, entry_id) FROM clinical_entries c
                         WHERE kind = 'condition' AND c.encounter_id = e.encounter_id), []))[1:8] AS given
    FROM encounters e LEFT JOIN patients USING (patient_id)
), headers AS (
    SELECT *, if(len(given) = 0, [code], given) AS codes, coalesce(stop_ts < DATE '2026-01-01', false) AS closed
    FROM stated
)
SELECT encounter_id, array_to_string(codes, ',') AS diagnoses,
       least(start_ts, (SELECT min(c.start_ts) FROM clinical_entries c
                        WHERE kind = 'condition' AND c.patient_id = h.patient_id AND list_contains(codes, c.code)
                          AND c.start_ts <= h.start_ts
                          AND (c.stop_ts IS NULL OR c.stop_ts > h.start_ts))) AS illness_ts,
       CASE lower(encounter_class)
            WHEN 'ambulatory' THEN 1 WHEN 'outpatient' THEN 2 WHEN 'inpatient' THEN 3
            WHEN 'emergency' THEN 4 WHEN 'urgentcare' THEN 5
            WHEN 'wellness' THEN if(date_diff('month', birth_date, start_ts::DATE)
                                    - (day(start_ts) < day(birth_date))::INT < 18 * 12, 10, 20)
            ELSE 99 END AS department,
       if(closed, 'CLOSED', 'BILLED') AS status,
       if(closed, 0, covered_cost)::DECIMAL(24, 6) AS outstanding_payer,
       if(closed, 0, cost - covered_cost)::DECIMAL(24, 6) AS outstanding_patient
FROM headers h JOIN ${claim_totals} t ON t.claim_id = 'E:' || h.encounter_id
