SELECT e.patient_id, p.gender, p.birth_date, e.encounter_id, e.encounter_class, e.start_ts,
       o.observed_at, o.code, o.value_num, o.units
FROM observations o
JOIN encounters e ON e.encounter_id = o.encounter_id
JOIN patients p ON p.patient_id = e.patient_id
