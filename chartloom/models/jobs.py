"""Jobs that train a model, score later records, and publish the model with a JSON evaluation report.

Pass the `model_path` from a report to score with that model instead of training a new one.
"""

from datetime import UTC, date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from chartloom.functions.sql import literal
from chartloom.models import anomalies, forecast, visit_models
from chartloom.sources.extract import EXTRACT_TIME, Extract
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Commit, Output, open_store

TRAINING_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)


def _load_saved_model(model_path: str | None) -> PipelineModel | None:
    return PipelineModel.load(model_path) if model_path else None


def _publish_model(commit: Commit, result: visit_models.TrainingResult) -> None:
    """Save the model, metrics and predictions under the commit's version. `quality` records the model path."""
    path = commit.asset_path("model")
    result.model.save(path)
    report = result.quality.selectExpr(
        f"{commit.version} AS model_version", f"{literal(path)} AS model_path", "*"
    )
    commit.replace("quality", Output(report, format="json"))
    commit.replace("predictions", result.scored)


def admit_risk_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
    cutoff: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train an admission risk model for emergency visits, and publish risk tiers for recent visits."""
    result = visit_models.train_admission_risk(
        Extract(spark, data_dir), cutoff, _load_saved_model(model_path)
    )
    predictions = visit_models.with_risk_tier(result.scored)
    with open_store(spark, out, "admit-risk").commit() as commit:
        _publish_model(commit, result)
        commit.replace(
            "insights",
            visit_models.build_risk_tier_insights(predictions, commit.version, now),
        )
    return predictions.select("encounter_id", "admitted", "risk", "tier")


def stay_length_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train a model to predict inpatient length of stay at admission."""
    result = visit_models.train_stay_length(
        Extract(spark, data_dir), cutoff, _load_saved_model(model_path)
    )
    with open_store(spark, out, "stay-length").commit() as commit:
        _publish_model(commit, result)
    return result.scored


def readmission_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
    cutoff: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train a model to predict 30-day readmission risk at discharge."""
    result = visit_models.train_readmission_risk(
        Extract(spark, data_dir), cutoff, now, _load_saved_model(model_path)
    )
    with open_store(spark, out, "readmission").commit() as commit:
        _publish_model(commit, result)
    return result.scored.select("encounter_id", "readmitted", "risk")


def ed_arrival_forecast(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    first_day: date = date(2025, 12, 4),
    days: int = 28,
) -> DataFrame:
    """Forecast daily emergency arrivals per province, four weeks ahead by default."""
    extract = Extract(spark, data_dir)
    arrivals = materialize(
        forecast.count_daily_arrivals(extract.encounters, extract.organizations)
    )
    forecasts = materialize(forecast.forecast_arrivals(arrivals, first_day, days))
    with open_store(spark, out, "arrivals").commit() as commit:
        commit.replace("predictions", forecasts)
        commit.replace(
            "quality", Output(forecast.evaluate_forecast(forecasts), format="json")
        )
    return forecasts.drop("baseline")


def monitoring_anomalies(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
    cutoff: datetime = datetime(2025, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Fit vital sign baselines per monitored patient, and publish anomalies in later readings as insights."""
    readings = anomalies.get_monitor_readings(Extract(spark, data_dir).observations)
    baselines = materialize(
        anomalies.fit_baselines(readings.where(f"observed_at < {literal(cutoff)}"))
    )
    scored = materialize(
        anomalies.score_readings(
            readings.where(f"observed_at >= {literal(cutoff)}"), baselines
        )
    )
    with open_store(spark, out, "anomalies").commit() as commit:
        commit.replace("baselines", baselines)
        commit.replace("insights", anomalies.build_anomaly_insights(scored, now))
    return scored.select(*readings.columns, "score", "flagged")
