SELECT 'ed' AS view_name, encounter_id, patient_id, start_ts, encounter_class, description
FROM encounters WHERE encounter_class ILIKE 'emergency' OR description ILIKE '%emergency%'
UNION ALL
SELECT 'primary_care', encounter_id, patient_id, start_ts, encounter_class, description
FROM encounters WHERE description ILIKE '%primary%' OR description ILIKE '%clinic%'
