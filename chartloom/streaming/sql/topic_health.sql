SELECT bus_topic AS topic, sum(deliveries)::BIGINT AS deliveries, count(*) AS messages,
       count(*) FILTER (NOT valid) AS invalid, max(published_at) FILTER (valid) AS last_published_at,
       (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00Z') - epoch_us(last_published_at)) / 1e6 AS staleness_seconds,
       max(epoch_us(received_at) - epoch_us(published_at)) FILTER (valid) / 1e6 AS max_delay_seconds,
       avg((patient_ref IS NULL)::INT) FILTER (valid) AS patient_null_rate,
       avg((encounter_ref IS NULL)::INT) FILTER (valid) AS encounter_null_rate
FROM ${_checked_envelopes} GROUP BY bus_topic
