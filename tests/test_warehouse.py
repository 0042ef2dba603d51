from collections import Counter
from pathlib import Path

import pytest
from chartloom.warehouse import jobs
from tests.support.tables import read_output_table, write_extract


def test_csv_export_respects_table_filters_and_append_mode(spark, small_dir, out):
    table_filters = {
        "include": ["patients", "condition", "allergy"],
        "exclude": ["allergy"],
    }
    first_export = Counter(
        jobs.export_csv_tables(spark, small_dir, out, **table_filters).collect()
    )
    assert {row.table_name for row in first_export} == {"patients", "condition"}
    headers = {
        file.read_text().splitlines()[0]
        for file in Path(out).glob("*/table_name=condition/*.csv")
    }
    assert headers == {
        "start_ts,stop_ts,patient_id,encounter_id,code,description,base_cost"
    }
    with pytest.raises(FileExistsError):
        jobs.export_csv_tables(spark, small_dir, out, **table_filters)
    assert (
        Counter(
            jobs.export_csv_tables(
                spark, small_dir, out, **table_filters, append=True
            ).collect()
        )
        == first_export + first_export
    )


def test_csv_export_sanitizes_text_without_quoting(spark, tmp_path):
    # The malformed text is synthetic test data.
    patient = {
        "patient_id": "#1",
        "first_name": "\x01 a\x00b\u00a0\x00",
        "last_name": " ,\n",
        "street": 'x\\"y"',
        "city": "a,\r\nb",
    }
    (row,) = jobs.export_csv_tables(
        spark, write_extract(tmp_path, patients=[patient])
    ).collect()
    assert row.csv_line == '#1,,,a\x00b\u00a0,,,x\\"y",a  b'


def test_star_schema_load_is_idempotent(spark, small_dir, out):
    first_load = sorted(jobs.star_schema_load(spark, small_dir, out).collect())
    assert sorted(jobs.star_schema_load(spark, small_dir, out).collect()) == first_load
    surrogate_keys = sorted(
        row["patient_key"] for row in read_output_table(spark, out, "dim_patient")
    )
    assert surrogate_keys == list(range(1, len(surrogate_keys) + 1))
