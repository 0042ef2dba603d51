WITH fields AS (
    SELECT 'patients' AS table_name,
           [patient_id, birth_date::TEXT, death_date::TEXT, first_name, last_name, gender, street, city] AS cells
    FROM patients
    UNION ALL
    SELECT 'encounters',
           [encounter_id, strftime(start_ts, '%Y-%m-%dT%H:%M:%SZ'), strftime(stop_ts, '%Y-%m-%dT%H:%M:%SZ'),
            patient_id, encounter_class, code, description, base_cost::TEXT]
    FROM encounters
    UNION ALL
    SELECT 'observations',
           [strftime(observed_at, '%Y-%m-%dT%H:%M:%SZ'), patient_id, encounter_id, code, description,
            CASE WHEN isfinite(value_num) THEN round(value_num::TEXT::DECIMAL(38, 18), 1)::TEXT ELSE value_text END,
            units]
    FROM observations
    UNION ALL
    SELECT kind,
           [strftime(start_ts, '%Y-%m-%dT%H:%M:%SZ'), strftime(stop_ts, '%Y-%m-%dT%H:%M:%SZ'),
            patient_id, encounter_id, code, description, base_cost::TEXT]
    FROM clinical_entries WHERE kind != 'supply'
)
SELECT table_name,
       array_to_string([
           regexp_replace(regexp_replace(coalesce(cell, ''), '\r\n|\r|\n|,', ' ', 'g'),
                          '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
           FOR cell IN cells], ',') AS csv_line
FROM fields
