WITH steps AS (
    SELECT pathway, state_name AS from_state,
           lead(state_name) OVER (PARTITION BY patient_id, pathway ORDER BY seq) AS to_state
    FROM pathway_states
)
SELECT pathway, from_state, to_state, count(*) AS moves,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY pathway, from_state) AS percent
FROM steps WHERE to_state IS NOT NULL
GROUP BY pathway, from_state, to_state
