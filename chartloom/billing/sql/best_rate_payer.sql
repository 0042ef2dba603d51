WITH living AS (
    SELECT *, (SELECT count(*) FROM encounters e
               WHERE e.patient_id = p.patient_id AND start_ts BETWEEN DATE '2025-01-01' AND DATE '2026-01-01') AS visits
    FROM patients p WHERE death_date IS NULL OR death_date > DATE '2026-01-01'
)
SELECT patient_id, visits, payer_id, (12 * monthly_premium + copay * visits)::DECIMAL(18, 2) AS expected_cost
FROM living
LEFT JOIN payers ON programme = 'private'
      AND (income > 12 * monthly_premium + deductible OR (occupation >= 0.2 AND NOT isnan(occupation)))
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY expected_cost, payer_id) = 1
