SELECT encounter_id,
       if(birth_date IS NULL, NULL, greatest(0, date_diff('month', birth_date, start_ts::DATE)
                                                - (day(start_ts) < day(birth_date))::INT) // 12)::INT AS age,
       gender,
       (SELECT count(*) FROM encounters v
        WHERE v.patient_id = e.patient_id AND lower(v.encounter_class) = 'emergency'
          AND v.start_ts >= e.start_ts - INTERVAL 365 DAY AND v.start_ts < e.start_ts) AS prior_ed_visits,
       (SELECT count(DISTINCT code) FROM clinical_entries c
        WHERE c.patient_id = e.patient_id AND kind = 'condition'
          AND c.start_ts < e.start_ts AND (c.stop_ts IS NULL OR c.stop_ts > e.start_ts)) AS active_conditions,
       (SELECT first(value_num ORDER BY observed_at, value_num) FROM observations o
        WHERE o.encounter_id = e.encounter_id AND code = '8867-4' AND isfinite(value_num)) AS first_pulse,
       (SELECT last(value_num ORDER BY observed_at, value_num) FROM observations o
        WHERE o.encounter_id = e.encounter_id AND code = '8867-4' AND isfinite(value_num)) AS last_pulse,
       (SELECT max(value_num) FROM observations o
        WHERE o.encounter_id = e.encounter_id AND code = 'L003' AND isfinite(value_num)) AS peak_troponin,
       EXISTS (SELECT 1 FROM encounters s
               WHERE s.patient_id = e.patient_id AND lower(s.encounter_class) = 'inpatient'
                 AND s.start_ts BETWEEN e.start_ts AND e.start_ts + INTERVAL 24 HOUR) AS admitted
FROM encounters e LEFT JOIN patients p ON p.patient_id = e.patient_id
WHERE lower(encounter_class) = 'emergency' AND reason_code = 'C001'
