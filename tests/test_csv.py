"""Test CSV reading and writing. All malformed lines and edge-case strings are synthetic."""

import csv
import gzip
import random
from datetime import date, datetime

import pytest

from chartferry.sources.csv_dialect import CsvDialect, parse_lines, read_lines
from chartferry.sources.csv_text import read_csv, write_csv
from tests.support import to_multiset, make_df, rows_of, session_settings

WIDTHS = {"a": 8, "b": 8}


def parse(spark, lines, dialect=CsvDialect(), columns=WIDTHS):
    numbered_lines = [
        ("map.csv", line_no, line) for line_no, line in enumerate(["a,b", *lines], 1)
    ]
    raw_df = make_df(
        spark, "file_name string, line_no bigint, line_text string", numbered_lines
    )
    return [row[2:] for row in sorted(rows_of(parse_lines(raw_df, columns, dialect)))]


def generate_random_texts(count, alphabet):
    rng = random.Random(7)
    return ["".join(rng.choices(alphabet, k=rng.randrange(1, 7))) for _ in range(count)]


def test_parses_quotes_escapes_and_null_tokens(spark):
    cases = {
        '"a, b","q""r"': ("a, b", 'q"r'),
        "x\\,y, pad ": ("x,y", " pad "),
        'a"b,"\\"': ('a"b', "\\"),
        ',""': (None, ""),
        'NULL,"null"': (None, None),
        '\\N,"\\N"': (None, None),
        "\\\\N,Null": ("\\N", "Null"),
        "😀" * 8 + ",": ("😀" * 8, None),
    }
    assert parse(spark, cases) == [("loaded", *fields) for fields in cases.values()]


def test_invalid_lines_are_reported_without_failing_the_load(spark):
    malformed = [
        "",
        "one",
        "1,2,3",
        '"open,2',
        '"a"b,2',
        '"a" ,2',
        "1,2\\",
        '""",2',
        '"' * 100_001,
    ]
    too_long = ["123456789,", "," + "\\," * 50_000]
    assert parse(spark, [*malformed, *too_long, "1,2"]) == [
        *[("malformed", None, None)] * len(malformed),
        *[("too_long", None, None)] * len(too_long),
        ("loaded", "1", "2"),
    ]


def test_quoting_and_backslash_escaping_preserve_text(spark):
    texts = generate_random_texts(500, 'a,"\\ \né')
    lines = [
        '"' + t.replace('"', '""') + '",' + "".join("\\" + c for c in t) for t in texts
    ]
    assert parse(spark, lines) == [("loaded", text, text) for text in texts]


def test_parses_custom_dialect(spark):
    dialect = CsvDialect(delimiter="|", quote="'", escape="^", null_tokens=("-",))
    actual = parse(spark, ["'a|''b'|c^|d", "-|NULL"], dialect)
    assert actual == [("loaded", "a|'b", "c|d"), ("loaded", None, "NULL")]


def test_parses_dates_and_numbers_and_flags_invalid_values(spark):
    valid_cases = {
        "02/29/2024,1.5": (date(2024, 2, 29), 1.5),
        "3/1/2024,": (date(2024, 3, 1), None),
    }
    invalid_lines = [
        "02/30/2024,1",
        "2024-02-01,1",
        "3/1/24,1",
        "3/1/2024 x,1",
        "NULL,many",
    ]
    actual = parse(
        spark,
        [*valid_cases, *invalid_lines],
        columns={"day": "date", "share": "double"},
    )
    assert actual[: len(valid_cases)] == [
        ("loaded", *values) for values in valid_cases.values()
    ]
    assert actual[len(valid_cases) :] == [("bad_value", None, None)] * len(
        invalid_lines
    )


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, large):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 301)]
    (tmp_path / "a b+c.csv").write_text("\r\n".join(lines))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"first\nsecond\n"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        actual = sorted(rows_of(read_lines(spark, str(tmp_path))))
    assert actual == [
        *(("a b+c.csv", line_no, line) for line_no, line in enumerate(lines, 1)),
        ("packed.csv.gz", 1, "first"),
        ("packed.csv.gz", 2, "second"),
    ]


def test_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        *generate_random_texts(3000, 'a,"\\ \n\r\t#\x00é\ufeff'),
        "NULL",
        "\\N",
        "first",
        "x" * 50_000,
    ]
    rows = [(text, text) for text in texts] + [("first", "last"), ("", "")]
    write_csv(
        make_df(spark, "first string, last string", rows),
        str(tmp_path),
        rows_per_file=100,
    )
    assert to_multiset(read_csv(spark, str(tmp_path))) == to_multiset(rows)


def test_write_produces_standard_csv_and_overwrites_previous_output(spark, tmp_path):
    write_csv(make_df(spark, "old int", [(1,)]), str(tmp_path))
    row = (7, datetime(2024, 3, 10, 2, 30), None, 'a "b",\r\nc', "d\re")
    df = make_df(
        spark, "n bigint, at timestamp_ntz, gap string, note string, cr string", [row]
    )
    write_csv(df, str(tmp_path))
    (part_file,) = tmp_path.glob("*.csv")
    with part_file.open(newline="") as file:
        assert list(csv.reader(file)) == [
            ["n", "at", "gap", "note", "cr"],
            ["7", "2024-03-10 02:30:00.000000", "", 'a "b",\r\nc', "d\re"],
        ]


def test_ordinal_column_restores_file_order(spark, tmp_path):
    write_csv(
        spark.range(500).orderBy("id", ascending=False), str(tmp_path), rows_per_file=40
    )
    ordered_df = (
        read_csv(spark, str(tmp_path), ordinal="place").orderBy("place").select("id")
    )
    assert rows_of(ordered_df) == [(str(row_id),) for row_id in reversed(range(500))]
