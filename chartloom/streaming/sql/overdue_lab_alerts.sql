SELECT message_id, correlation_id, ordered_at, resulted_at, 'overdue' AS alert,
       TIMESTAMPTZ '2026-01-01 00:00:00Z' AS reported_at
FROM ${pending_labs} WHERE status = 'overdue'
