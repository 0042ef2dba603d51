WITH lines AS ${claim_line_coverage}, claims AS (
    SELECT t.claim_id, t.patient_id, t.cost AS total, coalesce(payer_name, 'NO_INSURANCE') AS insurer,
           if(drug.entry_id IS NULL, 'institutional', 'pharmacy') AS claim_type, e.encounter_id,
           coalesce(e.stop_ts, claim_ts) AS created_at, coalesce(e.code, drug.code) AS first_code
    FROM ${claim_totals} t
    JOIN lines l ON l.claim_id = t.claim_id AND line_no = 1
    LEFT JOIN payers p ON p.payer_id = t.payer_id
    LEFT JOIN clinical_entries drug ON t.claim_id = 'M:' || drug.entry_id
    LEFT JOIN encounters e ON e.encounter_id = if(drug.entry_id IS NULL, t.claim_id[3:], drug.encounter_id)
), items AS (
    SELECT claim_id, 1 AS item_no, 'encounter' AS item_kind, first_code AS code, NULL AS net FROM claims
    UNION ALL
    SELECT claim_id, 1 + row_number() OVER (PARTITION BY claim_id ORDER BY start_ts, entry_id),
           if(kind = 'condition', 'diagnosis', 'service'), code, if(kind = 'condition', NULL, greatest(base_cost, 0))
    FROM claims JOIN clinical_entries USING (encounter_id)
    WHERE claim_type = 'institutional' AND kind IN ('condition', 'procedure', 'immunization')
)
SELECT regexp_replace(claim_id, ':', '-') AS claim_id, item_no::INT AS item_no, patient_id, encounter_id, created_at,
       claim_type, insurer, total, item_kind, code, net::DECIMAL(18, 2) AS net
FROM claims JOIN items USING (claim_id)
