WITH causes AS (
    SELECT *, severity IS NOT NULL AND NOT coalesce(resolved, false) AS is_open
    FROM pathway_states WHERE state_type = 'Symptom' AND code IS NOT NULL AND entered_at <= DATE '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY patient_id, code, pathway ORDER BY seq DESC) = 1
)
SELECT patient_id, code AS symptom, (count(*) FILTER (is_open))::INT AS open_causes,
       max(if(is_open AND severity > 0, severity, 0)) AS severity, bool_or(is_open AND severity >= 20) AS active
FROM causes GROUP BY patient_id, code
