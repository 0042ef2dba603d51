WITH counties AS (
    SELECT province, county, avg(poverty_rate) AS rate FROM places WHERE county IS NOT NULL GROUP BY province, county
)
SELECT patient_id, if(place_id IS NULL, '00000', postal_code) AS postal_code, g.lat AS place_lat, g.lon AS place_lon,
       (SELECT avg(rate) FROM counties c
        WHERE c.province = p.province AND (p.county IS NULL OR c.county = p.county)) AS poverty_rate
FROM patients p LEFT JOIN places g ON g.province = p.province AND g.city IN (p.city, p.city || ' Town')
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY g.city != p.city, place_id) = 1
