WITH results AS (
    SELECT patient_id, code, observed_at, max(value_num) AS value_num
    FROM observations WHERE category = 'laboratory' AND isfinite(value_num) GROUP BY patient_id, code, observed_at
), trended AS (
    SELECT results.*, gender,
           greatest(0, date_diff('month', birth_date, observed_at::DATE)
                       - (day(observed_at) < day(birth_date))::INT) // 12 AS age,
           CASE WHEN lag(observed_at) OVER series >= observed_at - INTERVAL 7 DAY THEN lag(value_num) OVER series
           END AS previous
    FROM results LEFT JOIN patients USING (patient_id)
    WINDOW series AS (PARTITION BY patient_id, code ORDER BY observed_at)
), norms AS (
    SELECT code, unnest(ref_ranges, recursive := true), generate_subscripts(ref_ranges, 1) AS listed FROM concepts
)
SELECT patient_id, t.code, observed_at, value_num, range_version,
       CASE WHEN listed IS NULL THEN 'unknown' WHEN value_num < low THEN 'low' WHEN value_num > high THEN 'high'
            ELSE 'normal' END AS flag,
       CASE WHEN value_num > previous THEN 'up' WHEN value_num < previous THEN 'down'
            WHEN value_num = previous THEN 'flat' END AS trend_7d,
       observed_at + INTERVAL 14 DAY AS valid_until
FROM trended t
LEFT JOIN norms n ON n.code = t.code AND n.gender = t.gender AND age BETWEEN age_low AND age_high
      AND observed_at BETWEEN valid_from AND valid_to
QUALIFY row_number() OVER (PARTITION BY patient_id, t.code, observed_at
                           ORDER BY range_version DESC NULLS LAST, listed) = 1
