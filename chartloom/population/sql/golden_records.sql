WITH records AS (
    SELECT patient_id, province, unnest(site_records) AS r, generate_subscripts(site_records, 1) AS listed FROM patients
), judged AS (
    SELECT *,
           CASE WHEN regexp_full_match(r.dob_year, '[0-9]{4}') AND r.dob_year >= '1900'
                     AND regexp_full_match(r.dob_month, '[0-9]{1,2}') AND regexp_full_match(r.dob_day, '[0-9]{1,2}')
                THEN try_cast(r.dob_year || '-' || r.dob_month || '-' || r.dob_day AS DATE) END AS born,
           EXISTS (SELECT 1 FROM places g
                   WHERE g.province = records.province AND lower(g.city) = lower(r.city)) AS known
    FROM records
)
SELECT patient_id, 99999 + row_number() OVER (ORDER BY patient_id) AS link_id, count(*)::INT AS records,
       first(born ORDER BY listed) FILTER (born IS NOT NULL) AS birth_date,
       first(r.city ORDER BY listed) FILTER (known) AS city,
       birth_date IS NULL OR city IS NULL AS flagged
FROM judged GROUP BY patient_id
