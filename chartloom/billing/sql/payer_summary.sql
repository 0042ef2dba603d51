WITH paid AS (
    SELECT a.*, l.payer_id, l.secondary_payer_id, l.kind
    FROM ${adjudicate_claim_lines} a JOIN ${claim_line_coverage} l USING (claim_id, line_no)
), enrolled AS ${coverage_periods}, burden AS ${disease_burden}, months AS (
    SELECT *, unnest(generate_series(date_trunc('month', start_ts), stop_ts, INTERVAL 1 MONTH)) AS due FROM enrolled
), fees AS (
    SELECT unnest([payer_id, secondary_payer_id]) AS payer_id
    FROM months JOIN patients USING (patient_id)
    WHERE due >= start_ts AND due < stop_ts AND due < DATE '2026-01-01' AND (death_date IS NULL OR due < death_date)
)
SELECT p.payer_id,
       (coalesce(sum(a.coinsurance + payer_paid), 0)
        + (SELECT coalesce(sum(secondary_paid), 0) FROM paid WHERE secondary_payer_id = p.payer_id)
       )::DECIMAL(24, 6) AS amount_covered,
       coalesce(sum(a.copay + a.deductible + pocket), 0)::DECIMAL(24, 6) AS amount_uncovered,
       (monthly_premium * (SELECT count(*) FROM fees WHERE payer_id = p.payer_id))::DECIMAL(24, 6) AS revenue,
       count(*) FILTER (covered AND kind = 'encounter') AS covered_encounters,
       count(*) FILTER (NOT covered AND kind = 'encounter') AS uncovered_encounters,
       count(*) FILTER (covered AND kind = 'medication') AS covered_medications,
       count(*) FILTER (NOT covered AND kind = 'medication') AS uncovered_medications,
       count(*) FILTER (covered AND kind = 'procedure') AS covered_procedures,
       count(*) FILTER (NOT covered AND kind = 'procedure') AS uncovered_procedures,
       count(*) FILTER (covered AND kind = 'immunization') AS covered_immunizations,
       count(*) FILTER (NOT covered AND kind = 'immunization') AS uncovered_immunizations,
       (SELECT count(DISTINCT patient_id) FROM enrolled WHERE payer_id = p.payer_id) AS customers,
       (SELECT 12 * count(*) FROM enrolled WHERE payer_id = p.payer_id) AS member_months,
       (SELECT avg(qols) FROM burden
        WHERE patient_id IN (SELECT patient_id FROM enrolled WHERE payer_id = p.payer_id)) AS qols_avg
FROM payers p LEFT JOIN paid a ON a.payer_id = p.payer_id
GROUP BY p.payer_id, monthly_premium
