WITH reports AS (
    SELECT place_id, unnest(dose_reports, recursive := true), generate_subscripts(dose_reports, 1) AS listed FROM places
), corrected AS (
    SELECT * FROM reports WHERE report_date IS NOT NULL AND age_band IS NOT NULL AND doses_to_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY place_id, age_band, report_date ORDER BY listed DESC) = 1
), daily AS (
    SELECT *, greatest(0, doses_to_date - coalesce(
               lag(doses_to_date) OVER (PARTITION BY place_id, age_band ORDER BY report_date), 0)) AS doses
    FROM corrected
)
SELECT place_id, age_band, report_date, doses,
       doses / nullif(sum(doses) OVER (PARTITION BY place_id, age_band), 0) AS share,
       first_value(pct) OVER (PARTITION BY place_id, age_band ORDER BY report_date DESC) AS latest_pct
FROM daily
