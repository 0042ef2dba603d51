SELECT claim_id, patient_id, payer_id, count(*) AS line_count,
       sum(a.cost)::DECIMAL(24, 6) AS cost,
       sum(copay)::DECIMAL(24, 6) AS copay,
       sum(deductible)::DECIMAL(24, 6) AS deductible,
       sum(adjustment)::DECIMAL(24, 6) AS adjustment,
       sum(coinsurance)::DECIMAL(24, 6) AS coinsurance,
       sum(payer_paid)::DECIMAL(24, 6) AS payer_paid,
       sum(secondary_paid)::DECIMAL(24, 6) AS secondary_paid,
       sum(pocket)::DECIMAL(24, 6) AS pocket,
       sum(coinsurance + payer_paid)::DECIMAL(24, 6) AS covered_cost
FROM ${adjudicate_claim_lines} a JOIN ${claim_line_coverage} l USING (claim_id, line_no)
GROUP BY claim_id, patient_id, payer_id
