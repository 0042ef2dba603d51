SELECT encounter_id, patient_id, start_ts, code, death_date
FROM encounters LEFT JOIN patients USING (patient_id)
WHERE NOT coalesce(death_date <= DATE '2026-01-01' AND start_ts::DATE > death_date AND code != '308646001', false)
