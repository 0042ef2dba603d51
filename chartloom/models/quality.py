"""Model evaluation metrics."""

from pyspark.sql import DataFrame

from chartloom.functions.sql import cols
from chartloom.operators.ordered import SplitWindow, Sum


def evaluate_classifier(df: DataFrame, label_col: str, risk_col: str) -> DataFrame:
    """Return one row with the exact ROC AUC, mean predicted risk and observed positive rate.

    AUC is the probability that a positive case has a higher risk than a negative one; ties count as 0.5.
    """
    counts = df.groupBy(risk_col).agg(
        *cols(
            positives=f"count_if({label_col})", negatives=f"count_if(NOT {label_col})"
        )
    )
    ranked = SplitWindow.fit(df, [], [risk_col]).running(
        counts, outranked=Sum("negatives", before=True)
    )
    total_cases = "sum(positives + negatives)"
    concordant_pairs = "sum(positives * (outranked + negatives / 2))"
    return ranked.agg(
        *cols(
            scored=f"coalesce({total_cases}, 0)",
            area_under_roc=f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives))",
            mean_risk=f"sum({risk_col} * (positives + negatives)) / {total_cases}",
            observed_rate=f"sum(positives) / {total_cases}",
        )
    )
