WITH RECURSIVE living AS (
    SELECT patient_id, birth_date,
           greatest(0, date_diff('month', birth_date, DATE '2026-01-01') - (day(birth_date) > 1)::INT) AS age_months
    FROM patients WHERE death_date IS NULL OR death_date > DATE '2026-01-01'
), histories AS (
    SELECT patient_id, code,
           list(greatest(0, date_diff('month', birth_date, start_ts::DATE) - (day(start_ts) < day(birth_date))::INT)
                ORDER BY start_ts) AS ages
    FROM living JOIN clinical_entries USING (patient_id)
    WHERE kind = 'immunization' AND start_ts <= DATE '2026-01-01'
    GROUP BY patient_id, code
), walk AS (
    SELECT p.patient_id, v.code, age_months, coalesce(ages, []) AS ages, 0 AS taken,
           list_sort([slot FOR slot IN due_months IF age_months - slot < 48]) AS slots
    FROM living p
    JOIN concepts v ON coalesce(first_available, 0) <= 2026
    LEFT JOIN histories h ON h.patient_id = p.patient_id AND h.code = v.code
    WHERE coalesce(len(ages), 0) < len(due_months)
    UNION ALL
    SELECT patient_id, code, age_months, ages, taken + 1,
           CASE WHEN ages[taken + 1] - slots[1] BETWEEN 0 AND 47 THEN slots[2:] ELSE slots END
    FROM walk WHERE taken < len(ages)
)
SELECT patient_id, code, taken + 1 AS dose_no, slots[1] AS due_month, age_months::INT AS age_months
FROM walk WHERE taken = len(ages) AND slots[1] <= age_months
