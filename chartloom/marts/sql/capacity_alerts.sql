WITH census AS ${daily_bed_census}, compared AS (
    SELECT organization_id, census_date, occupied,
           (SELECT coalesce(sum(occupied), 0) / 28 FROM census earlier
            WHERE earlier.organization_id = c.organization_id
              AND earlier.census_date BETWEEN c.census_date - 28 AND c.census_date - 1) AS usual
    FROM census c
)
SELECT *, usual + 2 * sqrt(greatest(usual, 1)) AS threshold, occupied > threshold AS alert FROM compared
