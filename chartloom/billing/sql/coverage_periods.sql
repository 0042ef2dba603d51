WITH RECURSIVE enrolments AS (
    SELECT patient_id, birth_date, unnest(plans) AS plan, generate_subscripts(plans, 1) AS listed FROM patients
), periods AS (
    SELECT patient_id, (row_number() OVER turn)::INT AS period_no, plan.start_ts,
           coalesce(lead(plan.start_ts) OVER turn, plan.start_ts + INTERVAL 365 DAY) AS stop_ts,
           main.payer_id, backup.payer_id AS secondary_payer_id, main.programme,
           greatest(0, date_diff('month', birth_date, plan.start_ts::DATE)
                       - (day(plan.start_ts) < day(birth_date))::INT) // 12 AS age
    FROM enrolments
    LEFT JOIN payers main ON main.payer_id = plan.payer_id
    LEFT JOIN payers backup ON backup.payer_id = plan.secondary_payer_id
    WHERE plan.start_ts IS NOT NULL
    WINDOW turn AS (PARTITION BY patient_id ORDER BY plan.start_ts, listed)
), memberships AS (
    SELECT patient_id, 0 AS period_no, NULL::TEXT AS payer_id, 0 AS issued, NULL::TEXT AS ownership FROM patients
    UNION ALL
    SELECT p.patient_id, p.period_no, p.payer_id,
           CASE WHEN p.payer_id IS NULL OR (p.payer_id = m.payer_id AND age != 18) THEN issued ELSE issued + 1 END,
           CASE WHEN p.payer_id IS NULL THEN NULL
                WHEN p.payer_id = m.payer_id AND age != 18 THEN ownership
                WHEN age < 18 AND programme != 'low_income' THEN 'Guardian' ELSE 'Self' END
    FROM memberships m JOIN periods p ON p.patient_id = m.patient_id AND p.period_no = m.period_no + 1
)
SELECT patient_id, period_no, start_ts, stop_ts, p.payer_id, secondary_payer_id,
       CASE WHEN p.payer_id IS NOT NULL THEN issued END AS member_no, ownership
FROM periods p JOIN memberships USING (patient_id, period_no)
