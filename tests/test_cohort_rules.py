import pytest

from chartloom import Extract
from chartloom.cohorts.rules import evaluate_rules
from tests.support.tables import NOW, collect_rows

TRUE, FALSE = {"type": "true"}, {"type": "false"}


def get_cohort_members(spark, extract_dir: str, rules: dict) -> dict[str, set]:
    extract = Extract(spark, extract_dir)
    tables = {
        "entries": extract.clinical_entries,
        "observations": extract.observations,
        "states": extract.pathway_states,
    }
    rows = collect_rows(evaluate_rules(extract.patients, rules, NOW, **tables))
    assert not any(value is None for row in rows for value in row.values())
    return {name: {row["patient_id"] for row in rows if row[name]} for name in rules}


def test_evaluates_logical_and_date_rules(spark, small_dir):
    true_rules = [
        {"type": "and", "rules": []},
        {"type": "or", "rules": [FALSE, {"type": "not", "rule": FALSE}]},
        {"type": "at_least", "count": 2, "rules": [TRUE, FALSE, TRUE]},
        {"type": "date", "part": "year", "operator": "==", "value": 2026},
        {"type": "date", "operator": "<=", "value": "2026-01-01T00:00:00Z"},
    ]
    false_rules = [
        {"type": "or", "rules": []},
        {"type": "at_most", "count": 1, "rules": [TRUE, TRUE]},
        {"type": "date", "part": "month", "operator": ">", "value": 1},
    ]
    members_by_rule = get_cohort_members(
        spark,
        small_dir,
        {f"rule{index}": rule for index, rule in enumerate(true_rules + false_rules)},
    )
    assert [bool(patients) for patients in members_by_rule.values()] == [True] * len(
        true_rules
    ) + [False] * len(false_rules)


@pytest.mark.parametrize(
    ("rule", "complaint"),
    [
        ({"type": "horoscope"}, "unknown rule type"),
        ({"type": "not", "rule": {}}, "unknown rule type"),
        ({"type": "age", "operator": "~", "value": 1}, "unknown operator"),
        ({"type": "age", "operator": "<", "value": 1, "unit": "days"}, "unknown unit"),
        (
            {"type": "attribute", "name": "shoe_size", "operator": "is nil"},
            "unknown attribute",
        ),
        ({"type": "gender"}, "bad rule"),
        ({"type": "active", "kind": "condition", "codes": ["C001"]}, "no such table"),
    ],
)
def test_invalid_rules_raise_value_error(spark, small_dir, rule, complaint):
    with pytest.raises(ValueError, match=complaint):
        evaluate_rules(Extract(spark, small_dir).patients, {"faulty": rule}, NOW)
