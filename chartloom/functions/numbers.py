"""Numeric expressions and deterministic random sampling."""

from chartloom.functions.sql import literal

# Abramowitz and Stegun, formula 26.2.17: approximates the normal tail probability to within 7.5e-8.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def clamp(value: str, low: object, high: object) -> str:
    """Clamp a value to a range, propagating nulls."""
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def one_decimal(number: str) -> str:
    """Format a double or numeric string with exactly one decimal place, rounding half away from zero."""
    overflow_fallback = f"format_string('%.1f', double({number}))"
    return (
        f"coalesce(string(try_cast({number} AS decimal(38, 1))), {overflow_fallback})"
    )


def truncate_to_cents(amount: str) -> str:
    """Truncate a decimal amount toward zero to whole cents, returning null on overflow."""
    return f"try_cast(IF({amount} < 0, ceil({amount}, 2), floor({amount}, 2)) AS decimal(18, 2))"


def uniform(seed: int, *keys: str) -> str:
    """Return a uniform sample from [0, 1) that depends only on the seed and the keys.

    Unlike `rand()`, it is unaffected by row order, partitioning and task retries.
    """
    return f"(shiftrightunsigned(xxhash64({seed}L, {', '.join(keys)}), 11) / {2**53})"


def triangular(sample: str, low: str, mode: str, high: str) -> str:
    """Map a uniform sample to a triangular distribution. `low` may equal `high`."""
    width = f"({high} - {low})"
    below_mode = f"{low} + sqrt({sample} * {width} * ({mode} - {low}))"
    above_mode = f"{high} - sqrt((1 - {sample}) * {width} * ({high} - {mode}))"
    return f"IF({sample} * {width} < {mode} - {low}, {below_mode}, {above_mode})"


def normal_cdf(z: str) -> str:
    """Approximate the standard normal CDF at `z`."""
    t = f"(1 / (1 + {literal(_TAIL_SCALE)} * abs({z})))"
    polynomial = "0"
    for coefficient in reversed(_TAIL_COEFFICIENTS):
        polynomial = f"{t} * ({literal(coefficient)} + {polynomial})"
    return f"(0.5D + signum({z}) * (0.5D - exp(-{z} * {z} / 2) / sqrt(2 * pi()) * {polynomial}))"
