WITH lives AS (
    SELECT patient_id, birth_date, coalesce(death_date <= DATE '2026-01-01', false) AS dead,
           if(dead, death_date, DATE '2026-01-01') AS until,
           greatest(0, date_diff('month', birth_date, until) - (day(until) < day(birth_date))::INT) // 12 AS age
    FROM patients
), years AS (
    SELECT *, birth_date + floor(365.25 * i)::INT AS begins FROM (SELECT *, unnest(range(age + 1)) AS i FROM lives)
), weighted AS (
    SELECT *, least(1, 0.1658 * (i + 1) * exp(-0.04 * (i + 1)) * (
               SELECT coalesce(sum(disability_weight), 0) FROM clinical_entries c JOIN concepts USING (code)
               WHERE c.kind = 'condition' AND c.patient_id = y.patient_id
                 AND start_ts <= begins AND (stop_ts IS NULL OR stop_ts > begins))) AS w
    FROM years y
)
SELECT patient_id, age::INT AS age, sum(w) AS yld,
       if(dead, 0.00006 * pow(age, 3) - 0.0054 * pow(age, 2) - 0.8502 * age + 86.16, 0) AS yll,
       yld + yll AS daly, age - yld AS qaly, 1 - arg_max(w, i) AS qols
FROM weighted GROUP BY patient_id, age, dead
