WITH readings AS (
    SELECT facility, content ->> '$.code.coding[0].code' AS code,
           try_cast(content ->> '$.valueQuantity.value' AS DOUBLE) AS value,
           time_bucket(INTERVAL 5 MINUTE, occurred_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM ${_events}
    WHERE topic = 'rpm.observation.created' AND json_type(content, '$.code.coding[0].code') = 'VARCHAR'
      AND json_type(content, '$.valueQuantity.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
)
SELECT facility, code, window_start, count(*) AS readings, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value
FROM readings GROUP BY ALL
