WITH named AS (
    SELECT *, coalesce(lower(description), code) AS name,
           list_position(['condition', 'allergy', 'immunization', 'procedure', 'medication', 'careplan'], kind) AS rank
    FROM clinical_entries
), carried AS (
    SELECT DISTINCT e.encounter_id, c.kind, c.name
    FROM encounters e
    JOIN named c ON c.patient_id = e.patient_id
    JOIN encounters earlier ON earlier.encounter_id = c.encounter_id
    WHERE earlier.start_ts < e.start_ts AND earlier.stop_ts < e.start_ts
      AND (c.stop_ts IS NULL OR c.stop_ts > e.start_ts)
), brought AS (
    SELECT encounter_id,
           coalesce(string_agg(name, '; ' ORDER BY name) FILTER (kind = 'condition'), '') AS history,
           coalesce(string_agg(name, '; ' ORDER BY name) FILTER (kind = 'allergy'), '') AS allergies,
           coalesce(string_agg(name, '; ' ORDER BY name) FILTER (kind = 'medication'), '') AS medications
    FROM encounters LEFT JOIN carried USING (encounter_id) GROUP BY encounter_id
), done AS (
    SELECT encounter_id,
           coalesce(string_agg(name, '; ' ORDER BY rank, c.start_ts, entry_id) FILTER (rank <= 2), '') AS findings,
           coalesce(string_agg(name, '; ' ORDER BY rank, c.start_ts, entry_id) FILTER (rank > 2), '') AS plan
    FROM encounters LEFT JOIN named c USING (encounter_id) GROUP BY encounter_id
), visits AS (
    SELECT e.*, gender, marital, flags,
           CASE WHEN birth_date IS NOT NULL THEN greatest(0, date_diff('month', birth_date, e.start_ts::DATE)
                - (day(e.start_ts) < day(birth_date))::INT) // 12 END::INT AS age,
           if(period_no IS NULL, 'unknown insurance coverage', coalesce(payer_name, 'NO INSURANCE')) AS insurer,
           row_number() OVER (PARTITION BY e.patient_id ORDER BY e.start_ts DESC, encounter_id DESC) = 1 AS is_last
    FROM encounters e
    LEFT JOIN patients p ON p.patient_id = e.patient_id
    LEFT JOIN ${coverage_periods} c
           ON c.patient_id = e.patient_id AND c.start_ts <= e.start_ts AND e.start_ts < c.stop_ts
    LEFT JOIN payers USING (payer_id)
), worded AS (
    SELECT *, list_transform(
               [coalesce(description, code), reason_code, age::TEXT, gender, history,
                CASE marital WHEN 'M' THEN 'married' WHEN 'S' THEN 'single' END,
                if(list_contains(flags, 'smoker'), 'smokes', NULL), insurer, allergies, medications, findings, plan],
               lambda text: coalesce(nullif(text, ''), 'none recorded') || E'.\n') AS said
    FROM visits JOIN brought USING (encounter_id) JOIN done USING (encounter_id)
)
SELECT encounter_id, patient_id, start_ts AS created_at, if(is_last, 'current', 'superseded') AS status,
       'text/plain; charset=utf-8' AS content_type,
       concat('Note of ', start_ts::DATE, E'\n',
              E'\nCOMPLAINT\nVisit: ', said[1], 'Reason: ', said[2],
              E'\nHISTORY\nAge: ', said[3], 'Sex: ', said[4], 'Ongoing: ', said[5],
              E'\nSOCIAL HISTORY\nMarital status: ', said[6], 'Tobacco use: ', said[7], 'Insurer: ', said[8],
              E'\nALLERGIES\nKnown: ', said[9],
              E'\nMEDICATIONS\nTaking: ', said[10],
              E'\nASSESSMENT AND PLAN\nFindings: ', said[11], 'Plan: ', said[12]) AS note_text,
       age, insurer, history, allergies, medications, findings, plan
FROM worded
