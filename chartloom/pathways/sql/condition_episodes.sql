WITH events AS (
    SELECT *, row_number() OVER turn AS place,
           count(*) FILTER (state_type = 'ConditionEnd')
               OVER (turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_ends
    FROM pathway_states WHERE state_type IN ('ConditionOnset', 'ConditionEnd') AND code IS NOT NULL
    WINDOW turn AS (PARTITION BY patient_id, code ORDER BY entered_at, pathway, seq)
)
SELECT patient_id, code, (row_number() OVER (PARTITION BY patient_id, code ORDER BY earlier_ends))::INT AS episode_no,
       arg_min(pathway, place) AS pathway, arg_min(entered_at, place) AS start_ts,
       max(entered_at) FILTER (state_type = 'ConditionEnd') AS stop_ts
FROM events GROUP BY patient_id, code, earlier_ends
HAVING bool_or(state_type = 'ConditionOnset')
