WITH paid AS (
    SELECT a.*, l.payer_id, a.cost - copay - adjustment - coinsurance - payer_paid AS after_primary
    FROM ${adjudicate_claim_lines} a JOIN ${claim_line_coverage} l USING (claim_id, line_no)
), steps AS (
    SELECT claim_id, line_no,
           unnest(range(10)) AS step,
           unnest(['CHARGE', 'PAYMENT', 'ADJUSTMENT', 'PAYMENT', 'TRANSFEROUT', 'TRANSFERIN', 'PAYMENT',
                   'TRANSFEROUT', 'TRANSFERIN', 'PAYMENT']) AS txn_type,
           unnest([NULL, 'copay', NULL, 'primary', 'secondary', 'secondary', 'secondary',
                   'patient', 'patient', 'patient']) AS party,
           unnest([cost, copay, adjustment, coinsurance + payer_paid,
                   if(secondary_paid > 0, after_primary, 0), if(secondary_paid > 0, after_primary, 0), secondary_paid,
                   if(payer_id IS NULL, 0, after_primary - secondary_paid),
                   if(payer_id IS NULL, 0, after_primary - secondary_paid), deductible + pocket]) AS amount
    FROM paid
)
SELECT claim_id, line_no, (row_number() OVER turn)::INT AS txn_no, txn_type, party, amount::DECIMAL(24, 6) AS amount,
       (sum(CASE WHEN txn_type = 'CHARGE' THEN amount WHEN txn_type LIKE 'TRANSFER%' THEN 0 ELSE -amount END)
            OVER turn)::DECIMAL(24, 6) AS outstanding
FROM steps WHERE step = 0 OR amount > 0
WINDOW turn AS (PARTITION BY claim_id, line_no ORDER BY step)
