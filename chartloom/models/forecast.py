"""Forecasting daily emergency arrivals."""

from datetime import date

from pyspark.sql import DataFrame

from chartloom.functions.clinical import IS_EMERGENCY
from chartloom.functions.sql import cols, literal

# Half-life of the exponentially decaying weights used to estimate the current level.
LEVEL_HALF_LIFE_DAYS = 90

# Pseudocount that shrinks weekday and month factors toward 1 when history is sparse.
_PRIOR_ARRIVALS = 20


def count_daily_arrivals(encounters: DataFrame, organizations: DataFrame) -> DataFrame:
    """Count emergency `arrivals` per province and `arrival_date`. Days without arrivals are omitted."""
    return (
        encounters.where(IS_EMERGENCY)
        .join(organizations.where("province IS NOT NULL"), "organization_id")
        .groupBy("province", *cols(arrival_date="date(start_ts)"))
        .agg(*cols(arrivals="count(*)"))
    )


def forecast_arrivals(
    arrivals: DataFrame, first_day: date, horizon_days: int
) -> DataFrame:
    """Forecast arrivals per province for `horizon_days` starting at `first_day`, using only earlier data.

    The forecast is the province's recent level multiplied by weekday and month factors shared across
    provinces. The output also includes `actual` and a seasonal naive `baseline` that repeats the last
    training week. Window functions process one row per province and day, regardless of encounter volume.
    """
    start = literal(first_day)
    calendar = (
        arrivals.where(f"arrival_date < {start}")
        .groupBy("province")
        .agg(*cols(since="min(arrival_date)"))
        .selectExpr(
            "province",
            f"explode(sequence(since, {start} + {horizon_days - 1})) AS arrival_date",
        )
    )
    series = calendar.join(arrivals, ["province", "arrival_date"], "left").select(
        "province",
        "arrival_date",
        *cols(
            actual="coalesce(arrivals, 0)",
            known=f"IF(arrival_date < {start}, actual, NULL)",
            recency=f"IF(known IS NULL, NULL, pow(0.5, datediff({start}, arrival_date) / {LEVEL_HALF_LIFE_DAYS}))",
            weekday="dayofweek(arrival_date)",
            month="month(arrival_date)",
        ),
    )
    window = "PARTITION BY province ORDER BY arrival_date"
    lagged_sum = f"coalesce(sum(known) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 365 PRECEDING), 0)"
    trailing_mean = f"(sum(known) OVER ({window}) - {lagged_sum}) / least(365, row_number() OVER ({window}))"

    def build_seasonal_factor(season_col: str) -> str:
        """Build SQL for the smoothed ratio of arrivals to their trailing 365-day mean, per `season_col` value."""
        sum_template = f"({_PRIOR_ARRIVALS} + coalesce(sum({{}}) OVER (PARTITION BY {season_col}), 0))"
        return f"{sum_template.format('known')} / {sum_template.format('trend')}"

    level = "sum(recency * known) OVER (PARTITION BY province) / sum(recency * season) OVER (PARTITION BY province)"
    seasonal_naive = f"max(IF(arrival_date >= {start} - 7, known, NULL)) OVER (PARTITION BY province, weekday)"
    return (
        series.selectExpr("*", f"IF(known IS NULL, NULL, {trailing_mean}) AS trend")
        .selectExpr(
            "*",
            f"{build_seasonal_factor('weekday')} * {build_seasonal_factor('month')} AS season",
        )
        .select(
            "province",
            "arrival_date",
            "actual",
            *cols(
                forecast=f"round(season * {level}, 6)",
                baseline=f"coalesce({seasonal_naive}, 0)",
            ),
        )
        .where(f"arrival_date >= {start}")
    )


def evaluate_forecast(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean squared error of the forecast and of the baseline."""
    return forecasts.agg(
        *cols(
            scored="count(*)",
            mean_squared_error="avg(pow(forecast - actual, 2))",
            last_week_baseline_error="avg(pow(baseline - actual, 2))",
        )
    )
