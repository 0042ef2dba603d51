import math
from collections import Counter
from datetime import date
from decimal import Decimal

from chartloom import Extract
from chartloom.billing import enrolment, jobs
from tests.support.plain_json import group_by
from tests.support.tables import (
    NOW,
    assert_same_rows,
    read_rows,
    collect_rows,
    read_output_table,
    parse_utc,
    write_extract,
)


def test_deductible_accumulates_across_claims(spark, tmp_path, out):
    terms = {
        "deductible": 100,
        "copay": 20,
        "coinsurance": Decimal("0.8"),
        "adjustment_rate": 0,
        "monthly_premium": 0,
    }
    extract_dir = write_extract(
        tmp_path / "in",
        payers=[
            {"payer_id": "plan", "programme": "private", "services": ["*"]} | terms
        ],
        patients=[
            {
                "patient_id": "p",
                "birth_date": date(1980, 1, 1),
                "plans": [{"start_ts": parse_utc("2025-01-01"), "payer_id": "plan"}],
            },
        ],
        encounters=[
            {
                "encounter_id": "b",
                "patient_id": "p",
                "start_ts": parse_utc("2025-02-01"),
                "base_cost": 70,
            },
            {
                "encounter_id": "a",
                "patient_id": "p",
                "start_ts": parse_utc("2025-03-01"),
                "base_cost": 270,
            },
        ],
    )
    for _ in range(2):
        totals_df = jobs.claim_totals(spark, extract_dir, out)
    cost_shares = (
        totals_df.orderBy("cost")
        .select("copay", "deductible", "coinsurance", "pocket")
        .collect()
    )
    assert cost_shares == [(20, 50, 0, 0), (20, 50, 160, 40)]
    assert (
        len(read_output_table(spark, out, "claim_lines")),
        len(read_output_table(spark, out, "coverage_periods")),
    ) == (2, 1)
    ledger_df = (
        jobs.claim_ledger(spark, extract_dir, out)
        .where("claim_id = 'E:a'")
        .orderBy("txn_no")
    )
    assert ledger_df.select("amount", "outstanding").collect() == [
        (270, 270),
        (20, 250),
        (160, 90),
        (90, 90),
        (90, 90),
        (90, 0),
    ]
    assert {
        (row["patient_id"], row["member_no"])
        for row in read_output_table(spark, out, "transactions")
    } == {("p", 1)}


def test_prices_match_price_list_and_are_deterministic(spark, medium_dir):
    priced_rows = collect_rows(jobs.price_entries(spark, medium_dir))
    assert_same_rows(jobs.price_entries(spark, medium_dir), priced_rows)
    items = {
        ("encounter", row["encounter_id"]): row
        for row in read_rows(medium_dir, "encounters")
    }
    items |= {
        (row["kind"], str(row["entry_id"])): row
        for row in read_rows(medium_dir, "clinical_entries")
    }
    provinces = {
        row["patient_id"]: row["province"] for row in read_rows(medium_dir, "patients")
    }
    places_by_province = group_by(
        read_rows(medium_dir, "places"), lambda place: place["province"]
    )
    list_prices = {
        row["code"]: list(row["price"].values())
        for row in read_rows(medium_dir, "concepts")
        if row["price"]
    }
    valid_prices = {
        code: price
        for code, price in list_prices.items()
        if None not in price and price == sorted(price)
    }
    assert len(priced_rows) == len(items)

    for kind, rows in group_by(priced_rows, lambda row: row["kind"]).items():
        default_price = {
            "encounter": 125,
            "procedure": 500,
            "medication": 255,
            "immunization": 136,
        }.get(kind, 0)
        residual_sum = variance = 0
        for row in rows:
            item = items[kind, row["row_id"]]
            factors = [
                place["cost_factor"]
                for place in places_by_province.get(
                    provinces.get(item["patient_id"]), []
                )
            ]
            factor = max((value for value in factors if value is not None), default=1)
            low, mode, high = (
                factor * price
                for price in (default_price and valid_prices.get(item["code"]))
                or [default_price] * 3
            )
            assert (row["factor"], row["lowest"], row["highest"]) == (factor, low, high)
            assert low - 0.01 <= float(row["price"]) <= high
            residual_sum += float(row["price"]) - (low + mode + high) / 3
            variance += ((high - low) ** 2 - (mode - low) * (high - mode)) / 18
        assert abs(residual_sum) <= 5 * math.sqrt(variance) + 0.01 * len(rows)


def test_plan_selection_is_independent_of_rate_sheet_count(spark, awkward_dir):
    extract = Extract(spark, awkward_dir)
    multi_sheet_df = enrolment.choose_plans(
        extract.patients, extract.encounters, extract.payers, NOW, plans_per_sheet=1
    )
    assert_same_rows(
        multi_sheet_df, collect_rows(jobs.best_rate_payer(spark, awkward_dir))
    )


def test_random_payer_samples_affordable_plans_uniformly(spark, large_dir):
    patients = {row["patient_id"]: row for row in read_rows(large_dir, "patients")}
    plans = [
        payer
        for payer in read_rows(large_dir, "payers")
        if payer["programme"] == "private"
    ]
    actual_counts = Counter()
    expected_counts = Counter()
    for row in collect_rows(jobs.random_payer(spark, large_dir)):
        income, occupation = (
            patients[row["patient_id"]][name] or 0 for name in ("income", "occupation")
        )
        affordable_payers = [
            plan["payer_id"]
            for plan in plans
            if occupation >= 0.2
            or income > 12 * plan["monthly_premium"] + plan["deductible"]
        ]
        assert row["payer_id"] in (affordable_payers or [None])
        actual_counts[row["payer_id"]] += 1
        expected_counts.update(
            {payer: 1 / len(affordable_payers) for payer in affordable_payers}
        )
    assert all(
        abs(actual_counts[payer] - mean) <= 5 * math.sqrt(mean)
        for payer, mean in expected_counts.items()
    )
