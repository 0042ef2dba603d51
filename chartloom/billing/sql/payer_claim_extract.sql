WITH items AS (
    SELECT entry_id, encounter_id, lower(encounter_class) AS visit_class,
           row_number() OVER (PARTITION BY encounter_id
                              ORDER BY list_position(['condition', 'procedure', 'medication', 'device'], kind),
                                       c.start_ts, entry_id) AS line_no,
           coalesce(c.base_cost, 0) AS line_cost,
           sum(coalesce(c.base_cost, 0)) OVER claim AS claim_cost,
           bool_or(kind = 'medication') OVER claim AS drugs,
           bool_or(kind = 'procedure') OVER claim AS procedures,
           bool_or(kind = 'device') OVER claim AS devices
    FROM clinical_entries c JOIN encounters USING (encounter_id)
    WHERE kind IN ('condition', 'procedure', 'medication', 'device')
    WINDOW claim AS (PARTITION BY encounter_id)
)
SELECT entry_id, encounter_id, line_no::INT AS line_no, line_cost::DECIMAL(18, 2) AS line_cost,
       claim_cost::DECIMAL(24, 6) AS claim_cost, covered_cost,
       greatest(claim_cost - covered_cost, 0)::DECIMAL(24, 6) AS patient_paid,
       CASE WHEN drugs AND NOT procedures THEN 'pharmacy'
            WHEN devices AND NOT drugs AND NOT procedures THEN 'professional-nonclinician'
            WHEN visit_class IN ('emergency', 'ambulatory', 'inpatient', 'wellness', 'urgentcare')
                THEN 'inpatient-facility'
            ELSE 'outpatient-facility' END AS claim_type
FROM items JOIN ${claim_totals} t ON t.claim_id = 'E:' || encounter_id
