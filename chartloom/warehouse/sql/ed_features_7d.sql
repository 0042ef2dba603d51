WITH visits AS (
    SELECT DISTINCT patient_id, start_ts AS ed_start
    FROM encounters WHERE encounter_class ILIKE 'emergency' OR description ILIKE '%emergency%'
)
SELECT v.patient_id, ed_start,
       (SELECT count(*) FROM observations o
        WHERE o.patient_id = v.patient_id AND category = 'laboratory'
          AND observed_at BETWEEN ed_start - INTERVAL 7 DAY AND ed_start) AS labs_last_7d,
       (SELECT count(*) FROM clinical_entries c
        WHERE c.patient_id = v.patient_id AND kind = 'procedure'
          AND start_ts BETWEEN ed_start - INTERVAL 30 DAY AND ed_start) AS procedures_last_30d,
       gender, birth_date
FROM visits v LEFT JOIN patients p ON p.patient_id = v.patient_id
