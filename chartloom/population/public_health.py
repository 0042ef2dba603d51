"""Local infection and vaccination reports."""

from pyspark.sql import DataFrame

from chartloom.functions.numbers import is_finite
from chartloom.functions.sql import cols, literal
from chartloom.operators.joins import range_lookup_join, lookup_join
from chartloom.operators.ordered import top_per_key

# Exposure is checked every four days, so each check covers four days of infection probability.
DAYS_PER_EXPOSURE_CHECK = 4
EXIT_PROBABILITY = 0.0001

_DEFAULT_PROBABILITIES = {
    "infection_chance": 0.0,
    "exit_chance": 0.0,
    "wait_chance": 1.0,
}


def build_exposure_bands(places: DataFrame) -> DataFrame:
    """Compute infection, exit and wait probabilities per place and report date.

    Each band spans the day's first to last millisecond. Later reports for the same date are treated as corrections.
    """
    reports = places.selectExpr(
        "place_id", "posexplode(case_reports) AS (listed, report)"
    ).select("*", "report.*")
    return top_per_key(
        reports.where("report_date IS NOT NULL"),
        ["place_id", "report_date"],
        ["listed DESC"],
    ).select(
        "place_id",
        "report_date",
        *cols(
            from_ms="unix_millis(timestamp(report_date))",
            to_ms="unix_millis(timestamp(report_date + 1)) - 1",
            infection_chance=f"IF({is_finite('per_million')}, {DAYS_PER_EXPOSURE_CHECK} * per_million / 1000000, 0)",
            exit_chance=literal(EXIT_PROBABILITY),
            wait_chance="1 - infection_chance - exit_chance",
        ),
    )


def join_exposure_to_encounters(
    encounters: DataFrame, patients: DataFrame, places: DataFrame, bands: DataFrame
) -> DataFrame:
    """Look up the exposure probabilities for the patient's home city at the start of each encounter."""
    cities = places.groupBy("province", "city").agg(*cols(place_id="min(place_id)"))
    patient_places = lookup_join(
        patients, cities, ["province", "city"], "inner"
    ).select("patient_id", "place_id")
    encounter_places = encounters.join(patient_places, "patient_id", "left").selectExpr(
        "encounter_id", "place_id", "start_ts", "date(start_ts) AS report_date"
    )
    time_bounds = {"unix_millis(start_ts)": ("from_ms", "to_ms")}
    exposures = range_lookup_join(
        encounter_places,
        bands,
        ["place_id", "report_date"],
        time_bounds,
        _DEFAULT_PROBABILITIES,
    )
    return exposures.select("encounter_id", "matched", *_DEFAULT_PROBABILITIES)


def daily_doses(places: DataFrame) -> DataFrame:
    """Derive doses per place, age band and report date from cumulative totals, clamping negative deltas to zero."""
    reports = (
        places.selectExpr("place_id", "posexplode(dose_reports) AS (listed, report)")
        .select("place_id", "listed", "report.*")
        .dropna(subset=["report_date", "age_band", "doses_to_date"])
    )
    partition_clause = "PARTITION BY place_id, age_band"
    return (
        top_per_key(reports, ["place_id", "age_band", "report_date"], ["listed DESC"])
        .select(
            "*",
            *cols(
                doses=f"greatest(0, doses_to_date - lag(doses_to_date, 1, 0) OVER ({partition_clause} ORDER BY report_date))"
            ),
        )
        .select(
            "place_id",
            "age_band",
            "report_date",
            "doses",
            *cols(
                share=f"try_divide(doses, sum(doses) OVER ({partition_clause}))",
                latest_pct=f"max_by(pct, report_date) OVER ({partition_clause})",
            ),
        )
    )
