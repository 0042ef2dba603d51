WITH measures(measure, from_class, days) AS (
    VALUES ('ed_return_7d', 'emergency', 7), ('readmission_30d', 'inpatient', 30),
           ('ed_to_primary_14d', 'emergency', 14)
), index_visits AS (
    SELECT * FROM encounters JOIN measures ON from_class = lower(encounter_class) WHERE stop_ts >= start_ts
), returns AS (
    SELECT i.encounter_id, measure, n.encounter_id AS next_encounter_id,
           (epoch_us(n.start_ts) - epoch_us(i.stop_ts)) / 3.6e9 AS gap_hours
    FROM index_visits i JOIN encounters n USING (patient_id)
    WHERE n.start_ts > i.stop_ts AND n.start_ts <= i.stop_ts + to_days(days)
      AND if(measure = 'ed_to_primary_14d', n.description ILIKE '%primary%' OR n.description ILIKE '%clinic%',
             lower(n.encounter_class) = from_class)
    QUALIFY row_number() OVER (PARTITION BY i.encounter_id, measure ORDER BY n.start_ts, n.encounter_id) = 1
)
SELECT encounter_id, measure, next_encounter_id IS NOT NULL AS returned, next_encounter_id, gap_hours
FROM index_visits LEFT JOIN returns USING (encounter_id, measure)
