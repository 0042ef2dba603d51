WITH named AS (
    SELECT pathway, state_name FROM pathway_states
    UNION SELECT code, unnest(state_names) FROM concepts WHERE kind = 'pathway'
), visits AS (
    SELECT *, seq = max(seq) OVER (PARTITION BY patient_id, pathway) AS is_last,
           trunc((epoch_us(coalesce(exited_at, DATE '2026-01-01')) - epoch_us(entered_at)) / 1e6)::BIGINT AS dwell
    FROM pathway_states
)
SELECT pathway, state_name, count(seq) AS entries, count(DISTINCT patient_id) AS patients,
       count(*) FILTER (is_last) AS occupants, coalesce(sum(dwell), 0)::BIGINT AS dwell_seconds,
       avg(dwell) AS mean_dwell_seconds
FROM named LEFT JOIN visits USING (pathway, state_name)
WHERE state_name IS NOT NULL
GROUP BY pathway, state_name
