WITH parsed AS (
    SELECT message_id, topic AS bus_topic, received_at, count(*) AS deliveries,
           -- DuckDB's parser allows trailing commas and numbers that JSON lacks.
           regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf') AS is_lax,
           if(json_valid(body) AND NOT is_lax, body, NULL)::JSON AS envelope
    FROM bus_messages WHERE topic NOT IN ('fhir.changes', 'insights') GROUP BY message_id, topic, received_at, body
), timed AS (
    SELECT *, list_transform([envelope ->> 'occurred_at', envelope ->> 'published_at'], lambda time: try_cast(
               regexp_extract(time, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]\d\d:\d\d)$')
               AS TIMESTAMPTZ)) AS times,
           ['event_id', 'topic', 'resource_type', 'resource'] AS required,
           ['patient_ref', 'encounter_ref', 'visit_number', 'facility', 'department', 'bed_ref', 'correlation_id',
            'resource_id', 'content_schema'] AS optional,
           ['source_system', 'logic_id', 'inputs_span'] AS origins,
           CASE WHEN json_type(envelope, 'sequence') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN (envelope ->> 'sequence')::DOUBLE END AS sequence
    FROM parsed
)
SELECT message_id, bus_topic, received_at, deliveries, times[1] AS occurred_at, times[2] AS published_at, sequence,
       envelope ->> 'event_id' AS event_id, envelope ->> 'topic' AS topic, envelope ->> 'patient_ref' AS patient_ref,
       envelope ->> 'encounter_ref' AS encounter_ref, envelope ->> 'facility' AS facility,
       envelope ->> 'bed_ref' AS bed_ref, envelope ->> 'correlation_id' AS correlation_id,
       envelope ->> 'resource_type' AS resource_type, envelope ->> 'resource' AS resource,
       envelope ->> '$.provenance.logic_id' AS logic_id,
       (list_has_all(required || optional || ['occurred_at', 'published_at', 'sequence', 'provenance'],
                     json_keys(envelope))
        AND list_has_all(origins || ['trace'], json_keys(envelope, 'provenance'))
        AND list_count(times) = 2
        AND list_bool_and([json_type(envelope, key) IS NOT DISTINCT FROM 'VARCHAR'
                           FOR key IN required || ['$.provenance.' || origin FOR origin IN origins]])
        AND list_bool_and([coalesce(json_type(envelope, key), 'NULL') IN ('VARCHAR', 'NULL')
                           FOR key IN optional || ['$.provenance.trace']])
        AND ((envelope ->> 'sequence') IS NULL OR sequence >= 0 AND sequence % 1 = 0)) IS TRUE AS valid
FROM timed
