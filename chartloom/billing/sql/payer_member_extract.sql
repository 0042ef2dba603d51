SELECT patient_id, member_no, payer_id, ownership, min(start_ts) AS covered_from, max(stop_ts) AS covered_until,
       count(*) AS periods,
       bool_or(start_ts <= DATE '2026-01-01' AND stop_ts > DATE '2026-01-01'
               AND (death_date IS NULL OR death_date > DATE '2026-01-01')) AS active,
       payer_name, programme, birth_date, gender, province
FROM ${coverage_periods} c JOIN patients USING (patient_id) JOIN payers USING (payer_id)
GROUP BY ALL
