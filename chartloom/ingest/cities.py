"""Assignment of numbered bundles to cities by percentage share."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame

from chartloom.functions.sql import cols, case_when, literal
from chartloom.operators.joins import lookup_join
from chartloom.operators.ordered import with_row_number

CITY_SHARES = {"Surrey": 50, "New Westminster": 25, "Coquitlam": 25}

# Exports also contain practitioner and hospital files, which are not patient bundles.
IS_PATIENT_BUNDLE = """(endswith(file_name, '.json')
    AND NOT startswith(file_name, 'practitioner') AND NOT startswith(file_name, 'hospital'))"""


def _validate_shares(shares: Mapping[str, int]) -> None:
    if sum(shares.values()) != 100 or min(shares.values()) < 0:
        raise ValueError(
            f"city shares must be percentages that total 100, not {dict(shares)}"
        )


def assign_city_round_robin(bundle_no: str, shares: Mapping[str, int]) -> str:
    """Map a 1-based bundle number to a city, so that every block of 100 bundles matches `shares`."""
    _validate_shares(shares)
    cutoffs = accumulate(shares.values())
    return case_when(
        (f"({bundle_no} - 1) % 100 < {cutoff}", literal(city))
        for city, cutoff in zip(shares, cutoffs)
    )


def assign_quotas(
    files: DataFrame, shares: Mapping[str, int] = CITY_SHARES
) -> DataFrame:
    """Assign each city a contiguous block of each run's bundles; the last city gets the remainder."""
    _validate_shares(shares)
    *leading, last = shares
    cutoffs = accumulate(
        (f"(run_size * {shares[city]} + 50) div 100" for city in leading),
        "{} + {}".format,
    )
    city = case_when(
        (
            (f"bundle_no <= {cutoff}", literal(name))
            for name, cutoff in zip(leading, cutoffs)
        ),
        literal(last),
    )
    bundles = files.where(IS_PATIENT_BUNDLE).select("file_path", "run_id")
    run_sizes = bundles.groupBy("run_id").agg(*cols(run_size="count(*)"))
    numbered_bundles = with_row_number(bundles, ["run_id"], ["file_path"], "bundle_no")
    return lookup_join(numbered_bundles, run_sizes, ["run_id"]).select(
        *numbered_bundles.columns, *cols(city=city)
    )
