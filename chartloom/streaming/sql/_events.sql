SELECT *, if(json_valid(resource), resource, NULL)::JSON AS content
FROM ${_checked_envelopes} WHERE valid
QUALIFY row_number() OVER (PARTITION BY event_id, topic, resource ORDER BY published_at, message_id) = 1
