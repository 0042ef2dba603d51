"""Tests that reading a CSV file in splits returns the same rows as reading it sequentially."""

import csv
import io
import random
from collections import Counter

import pytest
from pyspark.sql.types import StructType

from chartloom import configure
from chartloom.sources.quoted_csv import read_records, read_split_csv
from tests.support.task_log import logged_tasks, create_session_without_skew_mitigation

NOTES_SCHEMA = (
    StructType().add("id", "integer").add("note", "string").add("more", "string")
)


@pytest.fixture
def small_splits(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", 300)
    return session


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_record_boundaries_match_sequential_reader(small_splits, tmp_path, line_end):
    # These synthetic files are deliberately malformed, with stray, doubled and unclosed quotes.
    rng, expected = random.Random(1), Counter()
    for file_name in ("a.csv", "b.csv"):
        content = "".join(rng.choices(['"', ",", line_end, "é"], [3, 3, 2, 3], k=2000))
        content = f'"{f"long value{line_end}" * 90}",{content}end'
        (tmp_path / file_name).write_bytes(content.encode())
        expected.update(
            (file_name, *row)
            for row in csv.reader(io.StringIO(content, newline=""))
            if row
        )
    actual = Counter()
    for record in read_records(small_splits, str(tmp_path), line_end).collect():
        (row,) = csv.reader(io.StringIO(record.text, newline=""))
        actual[record.file_path.rpartition("/")[2], *row] += 1
    assert actual == expected


def test_handles_headers_blank_lines_and_malformed_rows(small_splits, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\ufeffid,note,more\n1,"two\n\nlines, ""quoted""",5" nail\n\nx,"a\nb",c\n'
    )
    (tmp_path / "b.csv").write_text("\n" * 400 + '"ID","note","more"\n\n2,,last')
    (tmp_path / "empty.csv").write_text("")
    assert {
        row[:-1]
        for row in read_split_csv(small_splits, str(tmp_path), NOTES_SCHEMA).collect()
    } == {
        (1, 'two\n\nlines, "quoted"', '5" nail', None),
        (None, "a\nb", "c", 'x,"a\nb",c'),
        (2, None, "last", None),
    }
    (tmp_path / "swapped.csv").write_text("id,more,note\n")
    with pytest.raises(ValueError, match="swapped.csv"):
        read_split_csv(small_splits, str(tmp_path), NOTES_SCHEMA)


def test_large_file_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "id,note,more\n" + "".join(f'{n},"a\nb",c\n' for n in range(20_000))
    )
    session = create_session_without_skew_mitigation(spark)
    session.conf.set("spark.sql.files.maxPartitionBytes", 8_000)
    with logged_tasks(session, tmp_path / "log") as log:
        rows = (
            read_split_csv(session, str(tmp_path / "large.csv"), NOTES_SCHEMA)
            .select("id", "note")
            .collect()
        )
    assert (
        sorted(rows) == [(n, "a\nb") for n in range(20_000)]
        and log.largest_share(10_000) < 0.2
    )
