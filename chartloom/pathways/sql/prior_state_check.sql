WITH seen AS (
    SELECT encounter_id, pathway, seq, state_name, coalesce(exited_at <= start_ts - INTERVAL 365 DAY, false) AS stale
    FROM encounters JOIN pathway_states USING (patient_id) WHERE entered_at <= start_ts
)
SELECT encounter_id, pathway,
       coalesce(arg_max(state_name = 'Treatment' AND NOT stale, seq)
                    FILTER (stale OR state_name IN ('Treatment', 'Recovery')), false) AS treated
FROM seen GROUP BY encounter_id, pathway
