WITH latest AS (
    SELECT patient_id, code, value_num FROM observations WHERE isfinite(value_num) AND observed_at <= DATE '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY patient_id, code ORDER BY observed_at DESC, value_num DESC) = 1
), eligible AS (
    SELECT *, (date_diff('month', birth_date, DATE '2026-01-01') - (day(birth_date) > 1)::INT) // 12 AS age
    FROM patients
    WHERE age >= 45 AND (death_date IS NULL OR death_date > DATE '2026-01-01')
      AND NOT coalesce(list_contains(flags, 'atrial_fibrillation'), false)
)
SELECT p.patient_id,
       least(10, greatest(0,
           (if(gender = 'M', [1, 2, 3, 4, 5, 6, 7, 7, 8], [-3, -2, 0, 1, 3, 4, 6, 7, 8]))[least(9, (age - 40) // 5)]
           + (bmi.value_num >= 30)::INT + (pressure.value_num >= 160)::INT
           + coalesce(list_contains(flags, 'blood_pressure_controlled'), false)::INT)) AS points,
       [0.01, 0.02, 0.02, 0.03, 0.04, 0.06, 0.08, 0.12, 0.16, 0.22, 0.3][points + 1]::DOUBLE AS risk
FROM eligible p
JOIN latest bmi ON bmi.patient_id = p.patient_id AND bmi.code = '39156-5'
JOIN latest pressure ON pressure.patient_id = p.patient_id AND pressure.code = '8480-6'
