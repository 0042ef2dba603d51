WITH reports AS (
    SELECT place_id, unnest(case_reports) AS report, generate_subscripts(case_reports, 1) AS listed FROM places
), bands AS (
    SELECT place_id, report.report_date, if(isfinite(report.per_million), 4 * report.per_million / 1000000, 0) AS chance
    FROM reports QUALIFY row_number() OVER (PARTITION BY place_id, report.report_date ORDER BY listed DESC) = 1
), homes AS (
    SELECT patient_id, min(place_id) AS place_id FROM patients JOIN places USING (province, city) GROUP BY patient_id
)
SELECT encounter_id, chance IS NOT NULL AS "matched", coalesce(chance, 0) AS infection_chance,
       if(chance IS NULL, 0, 0.0001)::DOUBLE AS exit_chance, 1 - infection_chance - exit_chance AS wait_chance
FROM encounters LEFT JOIN homes h USING (patient_id)
LEFT JOIN bands b ON b.place_id = h.place_id AND b.report_date = start_ts::DATE
