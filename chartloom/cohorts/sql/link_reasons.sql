SELECT t.entry_id, t.reason_code, count(c.entry_id) AS matches,
       first(c.entry_id ORDER BY c.start_ts, c.entry_id) AS first_condition_id,
       last(c.entry_id ORDER BY c.start_ts, c.entry_id) AS latest_condition_id
FROM clinical_entries t
LEFT JOIN (SELECT * FROM clinical_entries WHERE kind = 'condition') c
       ON c.patient_id = t.patient_id AND c.code = t.reason_code AND c.start_ts <= t.start_ts
WHERE t.kind IN ('procedure', 'medication') AND t.reason_code IS NOT NULL
GROUP BY t.entry_id, t.reason_code
