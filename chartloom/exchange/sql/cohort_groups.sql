WITH members AS (
    SELECT 'all' AS cohort, patient_id FROM patients
    UNION SELECT 'flag:' || unnest(flags), patient_id FROM patients
)
SELECT cohort, 'urn:uuid:' || patient_id AS member_ref, count(*) OVER (PARTITION BY cohort) AS quantity
FROM members WHERE cohort IS NOT NULL
