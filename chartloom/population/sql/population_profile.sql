SELECT grouping(city) = 1 AS is_total, city, count(*) AS patients,
       count(*) FILTER (death_date IS NULL OR death_date > DATE '2026-01-01') AS alive,
       count(*) FILTER (death_date <= DATE '2026-01-01') AS dead,
       100 * count(*) / (SELECT count(*) FROM patients) AS percent
FROM patients GROUP BY ROLLUP (city)
