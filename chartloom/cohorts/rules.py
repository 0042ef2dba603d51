"""Evaluate declarative cohort rules, such as rules loaded from JSON, over a patient population.

A rule is a mapping with a `type` and that type's arguments:

    gender, race, socioeconomic   value
    age                           operator, value, unit ("years" or "months")
    date                          operator, value, part ("instant", "year" or "month")
    attribute                     name (a patient column), operator, value
    flag                          name
    expression                    sql (a Spark SQL predicate on patient columns)
    active                        kind, codes
    observation                   codes (the first with a non-null value is used), operator, value
    symptom                       name, operator, value
    prior_state                   pathway, name, since, within_days
    and, or                       rules
    at_least, at_most             count, rules
    not                           rule
    true, false

Rules use two-valued logic: a comparison with null is false, so its negation is true. Each source
table is scanned and aggregated once, regardless of the number of rules.
"""

import inspect
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from chartloom.cohorts.point_in_time import latest_value
from chartloom.functions.clinical import has_flag, is_active
from chartloom.functions.sql import cols, case_when, literal, is_in, quoted
from chartloom.functions.times import age_months, age_years
from chartloom.pathways.history import PriorState
from chartloom.pathways.symptoms import get_current_severity
from chartloom.population.profile import socioeconomic_category

Rule = Mapping[str, Any]

_COMPARISONS = ("<", "<=", "==", ">=", ">", "!=")
_NULL_TESTS = {"is nil": "IS NULL", "is not nil": "IS NOT NULL"}


def _lookup_option(options: Mapping[str, Any], key: object, option_name: str) -> Any:
    if key not in options:
        raise ValueError(
            f"unknown {option_name} {key!r}; expected one of {', '.join(options)}"
        )
    return options[key]


def _build_comparison(left: str, operator: str, value: object) -> str:
    sql_by_operator = {
        symbol: f"{symbol} {literal(value)}" for symbol in _COMPARISONS
    } | _NULL_TESTS
    return f"{left} {_lookup_option(sql_by_operator, operator, 'operator')}"


class _RuleCompiler:
    """Compiles rules into SQL predicates on a patient row and collects the per-patient aggregates they require."""

    def __init__(self, patient_columns: Sequence[str], now: datetime):
        self.columns = {name: quoted(name) for name in patient_columns}
        self.now = literal(now)
        # Source table -> fact column -> (aggregate expression, row filter).
        self.facts: dict[str, dict[str, tuple[str, str]]] = defaultdict(dict)

    def of(self, rule: Rule) -> str:
        arguments = dict(rule)
        handlers = {
            name.removeprefix("_on_"): getattr(self, name)
            for name in dir(self)
            if name.startswith("_on_")
        }
        handler = _lookup_option(handlers, arguments.pop("type", None), "rule type")
        try:
            inspect.signature(handler).bind(**arguments)
        except TypeError as error:
            raise ValueError(f"bad rule {rule}: {error}") from None
        return f"coalesce({handler(**arguments)}, false)"

    def _fact(self, source: str, agg_expr: str, row_filter: str) -> str:
        name = f"_{source}_{len(self.facts[source])}"
        self.facts[source][name] = (agg_expr, row_filter)
        return name

    def _holding(self, rules: Sequence[Rule]) -> str:
        return " + ".join(["0", *(f"int({self.of(rule)})" for rule in rules)])

    def _on_true(self):
        return "true"

    def _on_false(self):
        return "false"

    def _on_not(self, rule):
        return f"NOT {self.of(rule)}"

    def _on_and(self, rules):
        return " AND ".join(["true", *map(self.of, rules)])

    def _on_or(self, rules):
        return " OR ".join(["false", *map(self.of, rules)])

    def _on_at_least(self, count, rules):
        return f"{self._holding(rules)} >= {int(count)}"

    def _on_at_most(self, count, rules):
        return f"{self._holding(rules)} <= {int(count)}"

    def _on_gender(self, value):
        return f"gender = {literal(value)}"

    def _on_race(self, value):
        return f"lower(race) = lower({literal(value)})"

    def _on_socioeconomic(self, value):
        return f"{socioeconomic_category()} = {literal(value)}"

    def _on_flag(self, name):
        return has_flag(name)

    def _on_expression(self, sql):
        return f"({sql})"

    def _on_attribute(self, name, operator, value=None):
        return _build_comparison(
            _lookup_option(self.columns, name, "attribute"), operator, value
        )

    def _on_age(self, operator, value, unit="years"):
        age_fn = _lookup_option(
            {"years": age_years, "months": age_months}, unit, "unit"
        )
        return _build_comparison(age_fn("birth_date", self.now), operator, value)

    def _on_date(self, operator, value, part="instant"):
        date_expr = _lookup_option(
            {
                "instant": self.now,
                "year": f"year({self.now})",
                "month": f"month({self.now})",
            },
            part,
            "part",
        )
        return _build_comparison(
            date_expr,
            operator,
            datetime.fromisoformat(value) if isinstance(value, str) else value,
        )

    def _on_active(self, kind, codes):
        row_filter = f"(kind = {literal(kind)} AND {is_in('code', codes)} AND {is_active(self.now)})"
        return self._fact("entries", f"bool_or({row_filter})", row_filter)

    def _on_observation(self, codes, operator, value=None):
        value_col = "value_text" if isinstance(value, str) else "value_num"
        latest_expr = (
            f"coalesce({', '.join(latest_value(code, value_col) for code in codes)})"
        )
        fact_col = self._fact(
            "observations",
            latest_expr,
            f"({is_in('code', codes)} AND observed_at <= {self.now})",
        )
        return _build_comparison(fact_col, operator, value)

    def _on_symptom(self, name, operator, value):
        row_filter = f"(symptom = {literal(name)})"
        fact_col = self._fact(
            "symptoms", f"max(severity) FILTER (WHERE {row_filter})", row_filter
        )
        return _build_comparison(f"coalesce({fact_col}, 0)", operator, value)

    def _on_prior_state(self, pathway, name, since=None, within_days=None):
        row_filter = f"(pathway = {literal(pathway)} AND entered_at <= {self.now})"
        return self._fact(
            "states",
            PriorState(name, since, within_days).holds_at(self.now, row_filter),
            row_filter,
        )


def evaluate_rules(
    patients: DataFrame,
    rules: Mapping[str, Rule],
    now: datetime,
    *,
    entries: DataFrame | None = None,
    observations: DataFrame | None = None,
    states: DataFrame | None = None,
) -> DataFrame:
    """Return one row per patient with a boolean column per named rule. Tables the rules reference are required."""
    compiler = _RuleCompiler(patients.columns, now)
    predicates = {name: compiler.of(rule) for name, rule in rules.items()}
    symptoms = None if states is None else get_current_severity(states, now)
    sources = {
        "entries": entries,
        "observations": observations,
        "states": states,
        "symptoms": symptoms,
    }
    for source, facts in compiler.facts.items():
        if sources[source] is None:
            raise ValueError(
                f"these rules look at {source}, but no such table was given"
            )
        filtered_df = sources[source].where(
            " OR ".join(row_filter for _, row_filter in facts.values())
        )
        aggregates = cols(**{name: agg_expr for name, (agg_expr, _) in facts.items()})
        patients = patients.join(
            filtered_df.groupBy("patient_id").agg(*aggregates), "patient_id", "left"
        )
    return patients.select("patient_id", *cols(**predicates))


def with_label(
    rule_results: DataFrame, precedence: Sequence[str], default: str
) -> DataFrame:
    """Add a `label` column with the first matching rule in `precedence`, or `default` if none match."""
    label_expr = case_when(
        ((quoted(name), literal(name)) for name in precedence), literal(default)
    )
    return rule_results.select("*", *cols(label=label_expr))
