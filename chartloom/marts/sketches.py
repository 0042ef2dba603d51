"""Approximate dashboard metrics from fixed-size sketches, which merge without shuffling the raw rows."""

from pyspark.sql import DataFrame

from chartloom.functions.clinical import HAS_FINITE_VALUE
from chartloom.functions.sql import cols

# 2**13 HyperLogLog registers give a standard error of about 1.2 percent.
_LOG2_REGISTERS = 13

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2000


def estimate_patients_served(encounters: DataFrame) -> DataFrame:
    """Count encounters and estimate distinct patients per organization and year. Null keys mark subtotals."""
    return (
        encounters.where("organization_id IS NOT NULL")
        .groupBy("organization_id", *cols(year="year(start_ts)"))
        .agg(
            *cols(
                visits="count(*)",
                sketch=f"hll_sketch_agg(patient_id, {_LOG2_REGISTERS})",
            )
        )
        .cube("organization_id", "year")
        .agg(
            *cols(
                encounters="sum(visits)",
                patients="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )


def estimate_measurement_percentiles(observations: DataFrame) -> DataFrame:
    """Estimate the 2.5th, 50th and 97.5th percentiles of readings per code and year."""
    quantiles = f"approx_percentile(value_num, array(0.025D, 0.5D, 0.975D), {_QUANTILE_ACCURACY})"
    return (
        observations.where(HAS_FINITE_VALUE)
        .groupBy("code", *cols(year="year(observed_at)"))
        .agg(*cols(readings="count(*)", quantiles=quantiles))
        .select(
            "code",
            "year",
            "readings",
            *cols(p025="quantiles[0]", p500="quantiles[1]", p975="quantiles[2]"),
        )
    )
