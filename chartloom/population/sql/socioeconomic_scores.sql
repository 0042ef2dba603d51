SELECT patient_id,
       CASE WHEN income IS NOT NULL THEN least(1, greatest(0, (income - 11000) / 64000)) END AS income_level,
       CASE WHEN isfinite(education) AND isfinite(occupation)
            THEN 0.2 * income_level + 0.7 * education + 0.1 * occupation END AS score,
       CASE WHEN round(score, 9) >= 0.66 THEN 'High' WHEN round(score, 9) >= 0.25 THEN 'Middle'
            WHEN score IS NOT NULL THEN 'Low' END AS category
FROM patients
