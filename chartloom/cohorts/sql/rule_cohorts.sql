WITH facts AS (
    SELECT *,
           greatest(0, date_diff('month', birth_date, DATE '2026-01-01') - (day(birth_date) > 1)::INT) AS months,
           coalesce(list_contains(flags, 'smoker'), false)::INT
           + (EXISTS (SELECT 1 FROM clinical_entries c
                      WHERE c.patient_id = p.patient_id AND kind = 'condition' AND code IN ('C002', 'C003')
                        AND start_ts <= DATE '2026-01-01' AND (stop_ts IS NULL OR stop_ts > DATE '2026-01-01')))::INT
           + coalesce((SELECT value_num >= 140 FROM observations o
                       WHERE o.patient_id = p.patient_id AND code = '8480-6' AND isfinite(value_num)
                         AND observed_at <= DATE '2026-01-01'
                       ORDER BY observed_at DESC, value_num DESC LIMIT 1), false)::INT AS signs
    FROM patients p
)
SELECT patient_id,
       gender = 'F' AND months // 12 >= 65 AS older_woman,
       months < 24 AS infant,
       coalesce(lower(race) = 'asian', false) AS asian,
       income IS NULL AS income_unknown,
       NOT coalesce(income > 75000, false) AS not_affluent,
       signs >= 2 AS at_risk,
       signs <= 1 AND NOT older_woman AS low_risk,
       CASE WHEN at_risk THEN 'at_risk' WHEN infant THEN 'infant' WHEN older_woman THEN 'older_woman'
            ELSE 'general' END AS label
FROM facts
