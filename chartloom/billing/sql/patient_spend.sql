WITH care AS (
    SELECT patient_id, sum(copay + deductible + pocket) AS own,
           sum(coinsurance + payer_paid + secondary_paid) AS insured
    FROM ${adjudicate_claim_lines} a JOIN ${claim_line_coverage} l USING (claim_id, line_no)
    GROUP BY patient_id
), months AS (
    SELECT *, unnest(generate_series(date_trunc('month', start_ts), stop_ts, INTERVAL 1 MONTH)) AS due
    FROM ${coverage_periods}
), fees AS (
    SELECT patient_id, sum(coalesce(main.monthly_premium, 0) + coalesce(backup.monthly_premium, 0)) AS fee
    FROM months m JOIN patients USING (patient_id)
    LEFT JOIN payers main ON main.payer_id = m.payer_id
    LEFT JOIN payers backup ON backup.payer_id = m.secondary_payer_id
    WHERE due >= start_ts AND due < stop_ts AND due < DATE '2026-01-01' AND (death_date IS NULL OR due < death_date)
    GROUP BY patient_id
)
SELECT patient_id,
       coalesce(own, 0)::DECIMAL(24, 6) AS care_expenses,
       coalesce(fee, 0)::DECIMAL(24, 6) AS premiums,
       (care_expenses + premiums)::DECIMAL(24, 6) AS expenses,
       coalesce(insured, 0)::DECIMAL(24, 6) AS coverage
FROM patients LEFT JOIN care USING (patient_id) LEFT JOIN fees USING (patient_id)
