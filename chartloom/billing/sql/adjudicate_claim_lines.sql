WITH claim_lines AS ${claim_line_coverage}, copays AS (
    SELECT l.* EXCLUDE (cost), l.cost::DECIMAL(24, 2) AS cost,
           p.deductible AS yearly, p.coinsurance AS rate, adjustment_rate,
           p.payer_id IS NOT NULL
               AND (service IS NULL OR list_has_any(services, [service, '*'])) AS covered,
           CASE WHEN NOT covered OR kind NOT IN ('encounter', 'medication') THEN 0
                WHEN service = 'wellness' AND year(claim_ts) >= 2006 THEN 0
                ELSE least(p.copay, l.cost) END AS copay
    FROM claim_lines l LEFT JOIN payers p ON p.payer_id = l.payer_id
), spent AS (
    SELECT *, (sum(CASE WHEN covered THEN cost - copay ELSE 0 END) OVER turn)::DECIMAL(24, 2) AS so_far
    FROM copays
    WINDOW turn AS (PARTITION BY patient_id, period_no ORDER BY claim_ts, claim_id, line_no)
), shares AS (
    SELECT *,
           CASE WHEN covered THEN least(so_far, yearly) - least(so_far - (cost - copay), yearly) ELSE 0 END AS met,
           CASE WHEN covered THEN least(adjustment_rate * cost, cost - copay - met) ELSE 0 END AS adjusted,
           cost - copay - met - adjusted AS remainder,
           CASE WHEN covered THEN rate * remainder ELSE 0 END AS shared,
           CASE WHEN covered AND rate = 0 THEN remainder ELSE 0 END AS whole,
           remainder - shared - whole AS rest,
           covered AND secondary_payer_id IS NOT NULL AS backed
    FROM spent
)
SELECT claim_id, line_no, covered,
       cost::DECIMAL(24, 6) AS cost,
       copay::DECIMAL(24, 6) AS copay,
       met::DECIMAL(24, 6) AS deductible,
       adjusted::DECIMAL(24, 6) AS adjustment,
       shared::DECIMAL(24, 6) AS coinsurance,
       whole::DECIMAL(24, 6) AS payer_paid,
       (CASE WHEN backed THEN rest ELSE 0 END)::DECIMAL(24, 6) AS secondary_paid,
       (CASE WHEN backed THEN 0 ELSE rest END)::DECIMAL(24, 6) AS pocket
FROM shares
