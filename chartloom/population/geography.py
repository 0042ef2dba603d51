"""Geocode patients against the gazetteer."""

from pyspark.sql import DataFrame

from chartloom.functions.sql import cols
from chartloom.operators.joins import lookup_join
from chartloom.operators.ordered import top_per_key

UNKNOWN_POSTAL_CODE = "00000"


def with_location_and_poverty_rate(patients: DataFrame, places: DataFrame) -> DataFrame:
    """Look up each patient's postal code, city centre coordinates and county poverty rate.

    Patient records omit the " Town" suffix of some place names. If the county is null, the rate
    falls back to the unweighted mean of the province's counties.
    """
    short_name = (
        "IF(endswith(city, ' Town'), left(city, length(city) - length(' Town')), NULL)"
    )
    city_aliases = places.selectExpr(
        "province",
        "place_id",
        "postal_code",
        "lat",
        "lon",
        f"posexplode(array(city, {short_name})) AS (shortened, city)",
    )
    cities = top_per_key(
        city_aliases.where("city IS NOT NULL"),
        ["province", "city"],
        ["shortened", "place_id"],
    )
    counties = (
        places.where("county IS NOT NULL")
        .groupBy("province", "county")
        .agg(*cols(county_rate="avg(poverty_rate)"))
    )
    provinces = counties.groupBy("province").agg(
        *cols(province_rate="avg(county_rate)")
    )
    geocoded = lookup_join(
        patients.select("patient_id", "province", "city", "county"),
        cities,
        ["province", "city"],
    )
    return lookup_join(
        lookup_join(geocoded, counties, ["province", "county"]), provinces, ["province"]
    ).select(
        "patient_id",
        *cols(
            postal_code=f"IF(place_id IS NULL, '{UNKNOWN_POSTAL_CODE}', postal_code)",
            place_lat="lat",
            place_lon="lon",
            poverty_rate="IF(county IS NULL, province_rate, county_rate)",
        ),
    )


def sample_places_by_population(
    patients: DataFrame, places: DataFrame, seed: int
) -> DataFrame:
    """Sample one place for each patient from their province, weighted by population.

    Each place covers a range of the province's cumulative population. A seeded hash of the patient id,
    modulo the total population, selects the range.
    """
    province_window = "OVER (PARTITION BY province)"
    ranges = places.where("population > 0").select(
        "province",
        "place_id",
        "population",
        *cols(
            tickets_through="sum(population) OVER (PARTITION BY province ORDER BY place_id)",
            all_tickets=f"sum(population) {province_window}",
            place_count=f"count(*) {province_window}",
        ),
    )
    is_in_range = f"tickets_through - pmod(xxhash64({seed}L, patient_id), all_tickets) BETWEEN 1 AND population"
    return lookup_join(
        patients.select("patient_id", "province"),
        ranges,
        ["province"],
        where=is_in_range,
    ).selectExpr(
        "patient_id", "province", "coalesce(place_count, 0) AS candidates", "place_id"
    )
