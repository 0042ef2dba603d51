SELECT message_id, event_id, topic, occurred_at, published_at, patient_ref, encounter_ref, facility, correlation_id,
       try_cast(sequence AS BIGINT) AS sequence, resource_type, logic_id, content IS NOT NULL AS resource_parsed,
       if(json_type(content, 'status') = 'VARCHAR', content ->> 'status', NULL) AS resource_status
FROM ${_events}
