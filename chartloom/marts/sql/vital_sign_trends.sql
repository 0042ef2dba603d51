WITH daily AS (
    SELECT patient_id, code, observed_at::DATE AS day, count(*) AS readings, avg(value_num) AS mean_value
    FROM observations WHERE category = 'vital-signs' AND isfinite(value_num) GROUP BY ALL
)
SELECT d.*, avg(w.mean_value) AS rolling_mean,
       CASE WHEN count(*) > 1 THEN regr_slope(w.mean_value, w.day - d.day) END AS slope_per_day
FROM daily d JOIN daily w ON w.patient_id = d.patient_id AND w.code = d.code AND w.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL
