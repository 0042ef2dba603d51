WITH judged AS (
    SELECT patient_id,
           birth_date <= DATE '1961-01-01'
               OR coalesce(list_contains(flags, 'end_stage_renal_disease'), false) AS senior,
           coalesce((gender = 'F' AND list_contains(flags, 'pregnant')) OR list_contains(flags, 'blindness')
                    OR income <= 14630, false) AS low_income,
           CASE WHEN senior AND low_income THEN 'dual' WHEN senior THEN 'senior' WHEN low_income THEN 'low_income'
                ELSE 'private' END AS programme
    FROM patients WHERE death_date IS NULL OR death_date > DATE '2026-01-01'
)
SELECT *, (SELECT min(payer_id) FROM payers p WHERE p.programme = j.programme AND p.programme != 'private') AS payer_id
FROM judged j
