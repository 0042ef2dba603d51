WITH visits AS (
    SELECT lower(encounter_class) AS visit_class, start_ts::DATE AS visit_date,
           CASE WHEN stop_ts >= start_ts THEN (epoch_us(stop_ts) - epoch_us(start_ts)) / 3.6e9 END AS hours,
           EXISTS (SELECT 1 FROM encounters s
                   WHERE s.patient_id = e.patient_id AND lower(s.encounter_class) = 'inpatient'
                     AND s.start_ts BETWEEN e.start_ts AND e.start_ts + INTERVAL 24 HOUR) AS admitted
    FROM encounters e WHERE lower(encounter_class) IN ('emergency', 'inpatient')
)
SELECT visit_class, visit_date, count(*) AS visits, count(hours) AS closed, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours,
       CASE WHEN visit_class = 'emergency' THEN avg(admitted::INT) END AS admit_rate
FROM visits GROUP BY visit_class, visit_date
