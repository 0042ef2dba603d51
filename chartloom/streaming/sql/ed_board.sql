WITH stages (topic, rank, stage) AS (
    VALUES ('ed.triage', 1, 'triaged'), ('ed.admit_decision', 2, 'boarding'), ('adt.admit', 3, 'admitted'),
           ('adt.transfer', 4, 'transferred'), ('adt.discharge', 5, 'discharged')
)
SELECT patient_ref, stage, published_at AS since, facility, bed_ref, stage != 'discharged' AS on_board
FROM ${_events} JOIN stages USING (topic) WHERE patient_ref IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_ref ORDER BY published_at DESC, rank DESC, message_id DESC) = 1
