WITH discharges AS (
    SELECT encounter_id, patient_id, stop_ts AS discharged_at, stop_ts + INTERVAL 14 DAY AS due_at,
           (SELECT min(start_ts) FROM encounters v
            WHERE v.patient_id = e.patient_id AND lower(v.encounter_class) IN ('ambulatory', 'outpatient', 'wellness')
              AND v.start_ts > e.stop_ts AND v.start_ts <= e.stop_ts + INTERVAL 14 DAY
              AND v.start_ts <= DATE '2026-01-01') AS seen_at
    FROM encounters e
    WHERE lower(encounter_class) = 'inpatient' AND stop_ts BETWEEN start_ts AND DATE '2026-01-01'
)
SELECT d.*,
       CASE WHEN seen_at IS NOT NULL THEN 'seen'
            WHEN death_date <= due_at AND death_date <= DATE '2026-01-01' THEN 'deceased'
            WHEN due_at < DATE '2026-01-01' THEN 'missed' ELSE 'due' END AS status
FROM discharges d LEFT JOIN patients USING (patient_id)
