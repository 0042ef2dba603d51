WITH episodes AS ${condition_episodes}, pieces AS (
    SELECT e.patient_id, e.code, episode_no, s.code AS symptom,
           s.code || ':' || string_agg(severity::TEXT, ':' ORDER BY entered_at, seq) AS piece
    FROM episodes e JOIN pathway_states s ON s.patient_id = e.patient_id AND s.pathway = e.pathway
    WHERE state_type = 'Symptom' AND s.code IS NOT NULL AND severity IS NOT NULL
      AND entered_at >= start_ts AND (stop_ts IS NULL OR entered_at <= stop_ts)
    GROUP BY e.patient_id, e.code, episode_no, s.code
)
SELECT patient_id, code, episode_no,
       if(birth_date IS NULL, NULL, greatest(0, date_diff('month', birth_date, start_ts::DATE)
                                                - (day(start_ts) < day(birth_date))::INT) // 12)::INT AS age_start,
       if(birth_date IS NULL OR stop_ts IS NULL, NULL,
          greatest(0, date_diff('month', birth_date, stop_ts::DATE)
                      - (day(stop_ts) < day(birth_date))::INT) // 12)::INT AS age_stop,
       count(symptom)::INT AS symptom_count, coalesce(string_agg(piece, ';' ORDER BY symptom), '') AS symptoms
FROM episodes LEFT JOIN patients USING (patient_id) LEFT JOIN pieces USING (patient_id, code, episode_no)
GROUP BY patient_id, code, episode_no, birth_date, start_ts, stop_ts
