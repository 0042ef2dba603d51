SELECT e.encounter_id, e.patient_id, e.start_ts, bool_or(kind = 'allergy' AND c.code IN ('A001', 'A003')) AS allergic
FROM encounters e
JOIN clinical_entries c
  ON c.patient_id = e.patient_id AND c.start_ts <= e.start_ts AND (c.stop_ts IS NULL OR c.stop_ts > e.start_ts)
GROUP BY e.encounter_id, e.patient_id, e.start_ts
HAVING bool_or(kind = 'condition' AND c.code IN ('C002', 'C003'))
   AND NOT bool_or(kind = 'medication' AND c.code IN ('M001', 'M002', 'M003'))
   AND NOT bool_or(kind = 'careplan' AND c.code = 'K001')
