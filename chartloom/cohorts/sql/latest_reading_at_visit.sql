SELECT e.encounter_id, o.code, o.observed_at, o.value_num, coalesce(o.value_num >= 126, false) AS raised
FROM encounters e
LEFT JOIN (SELECT * FROM observations WHERE code IN ('L006', 'L007') AND isfinite(value_num)) o
       ON o.patient_id = e.patient_id AND o.observed_at <= e.start_ts
QUALIFY row_number() OVER (PARTITION BY e.encounter_id ORDER BY o.code, o.observed_at DESC, o.value_num DESC) = 1
