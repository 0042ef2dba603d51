WITH living AS (
    SELECT patient_id,
           greatest(0, date_diff('month', birth_date, DATE '2026-01-01') - (day(birth_date) > 1)::INT) AS months,
           (SELECT max(start_ts) FROM encounters e
            WHERE e.patient_id = p.patient_id AND lower(encounter_class) = 'wellness'
              AND start_ts <= DATE '2026-01-01') AS last_visit,
           EXISTS (SELECT 1 FROM clinical_entries c
                   WHERE c.patient_id = p.patient_id AND kind = 'medication' AND stop_ts IS NULL
                     AND start_ts <= DATE '2026-01-01') AS chronic
    FROM patients p WHERE death_date IS NULL OR death_date > DATE '2026-01-01'
)
SELECT patient_id, last_visit,
       ((epoch_us(DATE '2026-01-01') - epoch_us(last_visit)) // 86400000000)::INT AS days_since,
       CASE WHEN months <= 1 THEN 30 WHEN months <= 5 THEN 60 WHEN months <= 17 THEN 90
            WHEN months // 12 <= 3 THEN 180 WHEN months // 12 <= 19 OR chronic THEN 365
            WHEN months // 12 <= 39 THEN 1095 WHEN months // 12 <= 49 THEN 730 ELSE 365 END AS recommended_days,
       last_visit IS NULL OR days_since >= recommended_days AS overdue
FROM living
