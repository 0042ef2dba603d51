"""Regularised linear models for admission risk, length of stay and readmission risk.

Each of the three training functions fits a new model unless a previously fitted one is passed in.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from chartloom.events.insights import build_insight_documents
from chartloom.functions import clinical
from chartloom.functions.clinical import IS_CLOSED, IS_EMERGENCY, IS_INPATIENT
from chartloom.functions.sql import cols, case_when, literal
from chartloom.functions.times import DAY, elapsed
from chartloom.marts.features import with_demographics, with_history
from chartloom.marts.stays import ADMISSION_HOURS, with_admission_flag
from chartloom.models.quality import evaluate_classifier
from chartloom.operators.ordered import Min
from chartloom.operators.temporal import as_of_join
from chartloom.sources.extract import Extract
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Output

TRIAGE_MINUTES = 30
READMISSION_DAYS = 30

_END_OF_TRIAGE = f"(start_ts + INTERVAL {TRIAGE_MINUTES} MINUTES)"
_VISIT_COLUMNS = ("encounter_id", "patient_id", "start_ts", "reason_code")

# Minimum risk score for each tier.
RISK_TIERS = (("high", 0.5), ("medium", 0.2), ("low", 0.0))


class _VitalSign(NamedTuple):
    """A vital sign, scaled as `(value - usual) / spread`. Out-of-range readings are treated as data entry errors."""

    code: str
    usual: float
    spread: float
    lowest: float
    highest: float


_VITAL_SIGNS = {
    "pulse": _VitalSign(clinical.PULSE, 78, 13, 20, 250),
    "breathing": _VitalSign(clinical.BREATHING_RATE, 15, 3, 3, 60),
    "oxygen": _VitalSign(clinical.OXYGEN_SATURATION, 96, 2, 50, 105),
    "temperature": _VitalSign(clinical.TEMPERATURE, 36.8, 0.5, 30, 44),
    "systolic": _VitalSign(clinical.SYSTOLIC, 128, 18, 50, 280),
}

# Features are on comparable scales so that they can share one regularisation penalty.
# Missing values are imputed as 0, the baseline.
_ARRIVAL_FEATURES = {
    "x_age": "(age - 50) / 20",
    "x_years_over_65": "greatest(age - 65, 0) / 20",
    "x_male": "int(gender = 'M') - 0.5",
    "x_ed_visits": "ln(1 + least(prior_ed_visits, 10))",
    "x_stays": "ln(1 + least(prior_stays, 10))",
    "x_conditions": "ln(1 + least(active_conditions, 10))",
    **{
        f"x_{name}": f"({name} - {vital.usual}) / {vital.spread}"
        for name, vital in _VITAL_SIGNS.items()
    },
}
_DISCHARGE_FEATURES = {**_ARRIVAL_FEATURES, "x_stay_length": "2 * ln(1 + actual_days)"}

# Ridge (L2) penalty, expressed in training rows. It shrinks rare reason codes towards the average.
_PRIOR_WEIGHT = 3.0
_REASON_BUCKETS = 4096


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its predictions on the holdout set, and a single row of evaluation metrics."""

    model: PipelineModel
    scored: DataFrame
    quality: DataFrame


def aggregate_triage_vitals(
    visits: DataFrame, observations: DataFrame, cutoff_sql: str
) -> DataFrame:
    """Average each vital sign per encounter_id up to `cutoff_sql`, a timestamp expression over `visits`."""
    in_valid_range = " OR ".join(
        f"(code = '{vital.code}' AND value_num BETWEEN {vital.lowest} AND {vital.highest})"
        for vital in _VITAL_SIGNS.values()
    )
    means = {
        name: f"avg(value_num) FILTER (WHERE code = '{vital.code}')"
        for name, vital in _VITAL_SIGNS.items()
    }
    return (
        observations.where(in_valid_range)
        .join(
            visits.selectExpr("encounter_id", f"{cutoff_sql} AS known_until"),
            "encounter_id",
        )
        .where("observed_at <= known_until")
        .groupBy("encounter_id")
        .agg(*cols(**means))
    )


def _build_features(
    visits: DataFrame,
    extract: Extract,
    features: dict[str, str],
    vitals_cutoff_sql: str,
) -> DataFrame:
    """Add the feature columns to each visit."""
    visits = materialize(visits)
    enriched = with_demographics(
        with_history(visits, extract.encounters, extract.clinical_entries),
        extract.patients,
    )
    with_vitals = enriched.join(
        aggregate_triage_vitals(visits, extract.observations, vitals_cutoff_sql),
        "encounter_id",
        "left",
    )
    feature_exprs = {
        name: f"double(coalesce({sql}, 0))" for name, sql in features.items()
    }
    return materialize(with_vitals.select(*visits.columns, *cols(**feature_exprs)))


def _fit_pipeline(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    features: dict[str, str],
    label: str,
) -> PipelineModel:
    n_examples = train_df.count()
    if not n_examples:
        raise ValueError("there are no visits to learn from before the cutoff")
    stages = [
        FeatureHasher(
            inputCols=["reason_code"], outputCol="reason", numFeatures=_REASON_BUCKETS
        ),
        VectorAssembler(inputCols=[*features, "reason"], outputCol="features"),
        estimator.setRegParam(_PRIOR_WEIGHT / n_examples)
        .setStandardization(False)
        .setMaxIter(40)
        .setTol(1e-5),
    ]
    return Pipeline(stages=stages).fit(
        train_df.selectExpr("*", f"double({label}) AS label")
    )


def _score_and_evaluate(
    model: PipelineModel, holdout_df: DataFrame, label_col: str
) -> TrainingResult:
    # Round for reproducibility: the last digits depend on task completion order.
    scored = materialize(
        model.transform(holdout_df)
        .withColumn("chances", vector_to_array("probability"))
        .selectExpr(
            "encounter_id",
            "patient_id",
            "start_ts",
            label_col,
            "round(chances[1], 6) AS risk",
        )
    )
    return TrainingResult(model, scored, evaluate_classifier(scored, label_col, "risk"))


def _get_completed_stays(encounters: DataFrame) -> DataFrame:
    return encounters.where(f"{IS_INPATIENT} AND {IS_CLOSED}").select(
        *_VISIT_COLUMNS,
        "stop_ts",
        *cols(actual_days=elapsed("start_ts", "stop_ts", DAY)),
    )


def train_admission_risk(
    extract: Extract, cutoff: datetime, model: PipelineModel | None = None
) -> TrainingResult:
    """Train an admission classifier on emergency visits before `cutoff` and score the remaining ones."""
    visits = with_admission_flag(
        extract.encounters.where(IS_EMERGENCY).select(*_VISIT_COLUMNS),
        extract.encounters,
    )
    examples = _build_features(visits, extract, _ARRIVAL_FEATURES, _END_OF_TRIAGE)
    before_cutoff = f"start_ts < {literal(cutoff)}"
    model = model or _fit_pipeline(
        LogisticRegression(family="binomial"),
        examples.where(before_cutoff),
        _ARRIVAL_FEATURES,
        "admitted",
    )
    return _score_and_evaluate(
        model, examples.where(f"NOT {before_cutoff}"), "admitted"
    )


def train_readmission_risk(
    extract: Extract,
    cutoff: datetime,
    now: datetime,
    model: PipelineModel | None = None,
) -> TrainingResult:
    """Train a classifier that predicts 30-day readmission at discharge.

    Stays need a complete follow-up window: by `cutoff` for the training set, and by `now` for the holdout set.
    """
    horizon = timedelta(days=READMISSION_DAYS)
    completed_stays = _get_completed_stays(extract.encounters)
    all_stays = extract.encounters.where(IS_INPATIENT)
    with_next_stay = as_of_join(
        completed_stays,
        all_stays,
        ["patient_id"],
        "stop_ts",
        "start_ts",
        strict=True,
        forward=True,
        next_stay=Min("start_ts"),
    )
    is_readmitted = f"(next_stay <= stop_ts + INTERVAL {READMISSION_DAYS} DAYS) IS TRUE"
    stays = with_next_stay.select(
        *completed_stays.columns, *cols(readmitted=is_readmitted)
    )
    examples = _build_features(
        stays, extract, _DISCHARGE_FEATURES, f"least({_END_OF_TRIAGE}, stop_ts)"
    )
    train_df = examples.where(f"stop_ts < {literal(cutoff - horizon)}")
    holdout_df = examples.where(
        f"stop_ts >= {literal(cutoff)} AND stop_ts < {literal(now - horizon)}"
    )
    model = model or _fit_pipeline(
        LogisticRegression(family="binomial"),
        train_df,
        _DISCHARGE_FEATURES,
        "readmitted",
    )
    return _score_and_evaluate(model, holdout_df, "readmitted")


def train_stay_length(
    extract: Extract, cutoff: datetime, model: PipelineModel | None = None
) -> TrainingResult:
    """Train a length-of-stay model on stays that ended before `cutoff` and score those starting at or after it.

    The label is log-transformed to target the typical length rather than the mean, which suits absolute error.
    """
    examples = _build_features(
        _get_completed_stays(extract.encounters),
        extract,
        _ARRIVAL_FEATURES,
        _END_OF_TRIAGE,
    )
    train_df = examples.where(f"stop_ts < {literal(cutoff)}")
    model = model or _fit_pipeline(
        LinearRegression(solver="l-bfgs"),
        train_df,
        _ARRIVAL_FEATURES,
        "ln(1 + actual_days)",
    )
    scored = materialize(
        model.transform(examples.where(f"start_ts >= {literal(cutoff)}")).selectExpr(
            "encounter_id",
            "actual_days",
            "round(greatest(expm1(prediction), 0), 6) AS predicted_days",
        )
    )
    median = train_df.selectExpr("approx_percentile(actual_days, 0.5)").scalar()
    metrics = scored.withColumn("median_days", median).agg(
        *cols(
            scored="count(*)",
            mean_absolute_error="avg(abs(predicted_days - actual_days))",
            median_baseline_error="avg(abs(median_days - actual_days))",
        )
    )
    return TrainingResult(model, scored, metrics)


def with_risk_tier(scored: DataFrame) -> DataFrame:
    """Add a `tier` column by bucketing `risk` according to `RISK_TIERS`."""
    tier = case_when(
        (f"risk >= {literal(threshold)}", literal(name))
        for name, threshold in RISK_TIERS
    )
    return scored.select("*", *cols(tier=tier))


def build_risk_tier_insights(
    tiered: DataFrame, model_version: int, now: datetime
) -> Output:
    """Build one `ed.admit_risk` insight per visit, valid from the end of triage to the end of the admission window."""
    return build_insight_documents(
        tiered,
        "ed.admit_risk",
        about=["encounter_id"],
        valid_from=_END_OF_TRIAGE,
        valid_until=f"(start_ts + INTERVAL {ADMISSION_HOURS} HOURS)",
        inputs_from="start_ts",
        provenance={"logic_id": literal(f"ed.admit_risk/model-v{model_version}")},
        payload=["patient_id", "risk", "tier"],
        now=now,
    )
