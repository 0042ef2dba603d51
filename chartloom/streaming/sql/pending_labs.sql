WITH distinct_events AS ${_events}
SELECT o.message_id, o.correlation_id, o.occurred_at AS ordered_at, min(r.occurred_at) AS resulted_at,
       (epoch_us(resulted_at) - epoch_us(ordered_at)) / 60e6 AS turnaround_minutes,
       CASE WHEN resulted_at IS NOT NULL THEN 'resulted'
            WHEN ordered_at + INTERVAL 4 HOUR < TIMESTAMPTZ '2026-01-01 00:00:00Z' THEN 'overdue'
            ELSE 'pending' END AS status
FROM distinct_events o
LEFT JOIN (FROM distinct_events WHERE topic = 'results.final.v1') r
       ON r.correlation_id = o.correlation_id
      AND r.occurred_at BETWEEN o.occurred_at AND o.occurred_at + INTERVAL 4 HOUR
WHERE o.topic = 'orders.created'
GROUP BY o.message_id, o.correlation_id, o.occurred_at
