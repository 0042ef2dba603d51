"""Inject realistic recording errors into children's growth data, as labelled test input for data cleaning tools."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.numbers import uniform
from chartloom.functions.sql import literal, record
from chartloom.operators.ordered import Last, Min, running
from chartloom.population.growth import MEASURES
from chartloom.sources.scratch import materialize

MAX_AGE_YEARS = 20

# The probability of each error per measurement.
ERROR_RATES = {
    "weight_unit": 0.0014,
    "weight_transpose": 0.001,
    "weight_switch": 0.0004,
    "weight_extreme": 0.0014,
    "weight_duplicate": 0.1385,
    "weight_carried_forward": 0.1324,
    "height_unit": 0.0007,
    "height_transpose": 0.001,
    "height_switch": 0.0005,
    "height_extreme": 0.0034,
    "height_absolute": 0.0233,
    "height_duplicate": 0.1248,
    "height_carried_forward": 0.1616,
}

# Pounds per kilogram and inches per centimetre.
_METRIC_TO_IMPERIAL = {"weight": 2.205, "height": 0.394}


def inject_errors(
    sessions: DataFrame, seed: int, rates: Mapping[str, float] = ERROR_RATES
) -> DataFrame:
    """Inject errors into the output of `build_growth_sessions` for patients aged up to 20.

    Returns one row per recorded value, with the `true_value` and the `errors` applied to produce `value_num`.
    Error types missing from `rates` are disabled.

    A value can be entered in imperial units, with its tens and ones digits transposed, multiplied by ten or
    3 to 6 cm too short; height and weight can be swapped; the previous value can be carried forward; and a
    near-duplicate reading, `copy_no` 1, can be added. BMI is recomputed when height or weight changes.
    """
    if unknown := rates.keys() - ERROR_RATES.keys():
        raise ValueError(f"unknown error types: {', '.join(sorted(unknown))}")

    def draw_uniform(salt: str) -> str:
        return uniform(seed, "patient_id", "observed_at", literal(salt))

    error_flags = [
        f"{error.split('_')[0]} IS NOT NULL AND {draw_uniform(error)} < {literal(float(rates.get(error, 0)))} AS {error}"
        for error in ERROR_RATES
    ]
    child_sessions = sessions.where(f"age_months div 12 <= {MAX_AGE_YEARS}")
    df = child_sessions.selectExpr(
        "*", *error_flags, *(f"{name} AS true_{name}" for name in MEASURES)
    )
    df = _carry_forward(
        materialize(
            _apply_entry_errors(df, shortfall=f"3 + 3 * {draw_uniform('shortfall')}")
        )
    )

    def build_reading(
        name: str, copy_no: int, value: str, errors: Mapping[str, str]
    ) -> str:
        labels = ", ".join(
            f"IF({condition}, '{label}', NULL)" for label, condition in errors.items()
        )
        return record(
            code=literal(MEASURES[name]),
            copy_no=str(copy_no),
            true_value=f"true_{name}",
            value_num=value,
            errors=f"concat_ws(',', {labels})",
        )

    readings = []
    for name in _METRIC_TO_IMPERIAL:
        errors = {
            error.removeprefix(f"{name}_"): error
            for error in ERROR_RATES
            if error.startswith(name)
        }
        errors["switch"] = "weight_switch OR height_switch"
        duplicate = f"IF({name}_duplicate, {name} + {draw_uniform(f'{name}_jitter')} - 0.5D, NULL)"
        readings += [
            build_reading(name, 0, name, errors | {"duplicate": "false"}),
            build_reading(name, 1, duplicate, errors),
        ]
    new_bmi = "try_divide(weight, pow(height / 100, 2))"
    is_bmi_stale = f"bmi IS NOT NULL AND {new_bmi} IS NOT NULL AND (weight != true_weight OR height != true_height)"
    readings.append(
        build_reading(
            "bmi",
            0,
            f"IF({is_bmi_stale}, {new_bmi}, bmi)",
            {"recomputed": is_bmi_stale},
        )
    )
    exploded = df.selectExpr(
        "patient_id", "observed_at", f"inline(array({', '.join(readings)}))"
    )
    return exploded.where("value_num IS NOT NULL")


def _update_columns(df: DataFrame, updates: Mapping[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(sql) for name, sql in updates.items()})


def _apply_entry_errors(df: DataFrame, shortfall: str) -> DataFrame:
    """Apply the flagged data entry errors that do not depend on other sessions."""

    def transpose_digits(value: str) -> str:
        return f"{value} + 9 * (floor({value}) % 10 - floor({value} / 10) % 10)"

    is_swapped = "weight_switch OR height_switch"
    for updates in (
        {
            name: f"IF({name}_unit, {name} * {literal(factor)}, {name})"
            for name, factor in _METRIC_TO_IMPERIAL.items()
        },
        {
            name: f"IF({name}_transpose, {transpose_digits(name)}, {name})"
            for name in _METRIC_TO_IMPERIAL
        },
        {
            "weight": f"IF({is_swapped}, height, weight)",
            "height": f"IF({is_swapped}, weight, height)",
        },
        {
            name: f"IF({name}_extreme, {name} * 10, {name})"
            for name in _METRIC_TO_IMPERIAL
        },
        {"height": f"IF(height_absolute, height - ({shortfall}), height)"},
    ):
        df = _update_columns(df, updates)
    return df


def _carry_forward(df: DataFrame) -> DataFrame:
    """Replace flagged values with the previous recorded value. A patient's first measurement is left unchanged."""
    aggs, updates = {}, {}
    for name in _METRIC_TO_IMPERIAL:
        flag_col = f"{name}_carried_forward"
        aggs[f"fresh_{name}"] = Last(f"IF({flag_col}, NULL, {name})", before=True)
        aggs[f"first_{name}"] = Min(
            f"IF({name} IS NULL, NULL, struct(observed_at, {name} AS value))",
            before=True,
        )
        updates[flag_col] = (
            f"{flag_col} AND {name} IS NOT NULL AND first_{name} IS NOT NULL"
        )
        updates[name] = (
            f"IF({updates[flag_col]}, coalesce(fresh_{name}, first_{name}.value), {name})"
        )
    return _update_columns(
        running(df, ["patient_id"], ["observed_at"], **aggs), updates
    )
