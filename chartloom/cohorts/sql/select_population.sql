SELECT patient_id, count(DISTINCT organization_id) AS providers
FROM patients JOIN encounters USING (patient_id)
WHERE start_ts <= DATE '2026-01-01' AND (death_date IS NULL OR death_date > DATE '2026-01-01')
GROUP BY patient_id
HAVING providers >= 1
