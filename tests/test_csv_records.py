"""Test that reading large CSV files in splits matches a sequential read. All data is synthetic."""

import csv
import gzip
import io
import random
from datetime import date

import pytest

from chartferry import Settings, jobs
from chartferry.cli import main
from chartferry.plans.conversion.concept_map import materialize_map
from chartferry.plans.conversion.wide import pivot_csv
from chartferry.sources import csv_records
from chartferry.sources.csv_dialect import STANDARD, CsvDialect
from chartferry.sources.csv_loads import FILE_ORDER, load_csv, read_csv_in_order
from chartferry.sources.csv_records import CsvRecords
from chartferry.sources.csv_text import read_csv, write_csv
from chartferry.sources.folders import materialize
from chartferry.sources.publications import Publication
from tests.records import make_form, make_map_lines, make_patient, make_visit_aliases
from tests.support import to_multiset, make_df, rows_of, session_settings, tables


@pytest.fixture(autouse=True)
def small_splits(spark, monkeypatch):
    """Read CSV files in 64-byte splits, with several splits per task."""
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "64",
        "spark.sql.files.maxPartitionNum": "8",
    }

    def materialize_with_small_splits(df, label):
        with session_settings(spark, split_conf if label == "csv-lines" else {}):
            return materialize(df, label)

    monkeypatch.setattr(csv_records, "materialize", materialize_with_small_splits)


def write_file(directory, content, name="extract.csv"):
    (directory / name).write_bytes(content.encode())
    return str(directory / name)


def parse_reference_records(content):
    """Parse one character at a time and return (first_line, last_line, text) for each record."""
    records, pending, state, has_invalid_quote = [], [], "start", False
    lines = content.removesuffix("\n").split("\n")
    for line_no, line in enumerate(lines, 1):
        pending.append((line_no, line))
        in_multiline_field = state == "quoted"
        for position, character in enumerate(line, 1):
            if state == "closed" and character != '"':
                ends_field = character == "," or (character, position) == (
                    "\r",
                    len(line),
                )
                has_invalid_quote = (
                    has_invalid_quote or in_multiline_field and not ends_field
                )
                in_multiline_field = False
            if state == "quoted":
                state = "closed" if character == '"' else state
            elif state == "escaped":
                state = "bare"
            elif character == '"' and state != "bare":
                state = "quoted"
            else:
                state = {",": "start", "\\": "escaped"}.get(character, "bare")
        if state != "quoted" or line_no == len(lines):
            merged_record = [
                (pending[0][0], line_no, "\n".join(text for _, text in pending))
            ]
            single_line_records = [(n, n, text) for n, text in pending]
            records += (
                single_line_records
                if has_invalid_quote or state == "quoted"
                else merged_record
            )
            pending, state, has_invalid_quote = [], "start", False
    return [(first, last, text.removesuffix("\r")) for first, last, text in records]


@pytest.mark.parametrize(
    "alphabet", ['a,"\\\n\r', 'aé,,"\n\n', ['"', ',"', '",', "a", "\n", "\n"]]
)
def test_scan_matches_reference_parser_on_random_input(spark, tmp_path, alphabet):
    content = "".join(random.Random(1).choices(alphabet, k=4000))
    records = CsvRecords.scan(
        spark, write_file(tmp_path, content), CsvDialect(header_lines=0)
    )
    actual_df = records.numbered_rows().select(
        "record_no", "first_line", "last_line", "record_text"
    )
    expected = parse_reference_records(content)
    assert (
        records.split_count > 50
        and sum(first < last for first, last, _ in expected) > 20
    )
    assert sorted(rows_of(actual_df)) == [
        (n, *record) for n, record in enumerate(expected, 1)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_standard_csv_loads_in_order_with_columns_from_header(
    spark, tmp_path, line_end
):
    rng, buffer = random.Random(2), io.StringIO()
    texts = ("".join(rng.choices('a,"\\ \né', k=rng.randint(1, 9))) for _ in range(400))
    rows = list(zip(texts, texts))
    rows[70] = ["NULL", "a line that looks like,a record\r\n" * 40]
    csv.writer(buffer, lineterminator=line_end).writerows(
        [["a.b", "two\nlines"], *rows]
    )
    load = load_csv(
        spark, write_file(tmp_path, "\N{BYTE ORDER MARK}" + buffer.getvalue())
    )
    assert load.loaded.columns[4:] == ["a.b", "two\nlines"]
    actual = [(row[0], *row[4:]) for row in sorted(rows_of(load.loaded))]
    assert actual == [(record_no, *row) for record_no, row in enumerate(rows, 1)]
    assert load.rejected.count() == 0


def test_bad_records_are_quarantined_and_counted(spark, tmp_path):
    lines = [
        "id,note,day",
        '1,"a',
        'b",2/1/2024',
        '2,"never closed,',
        "3,kept,",
        '4,"kept",',
    ]
    lines += ["5,far too wide,", '6,"",31/31/2024', "", '7,"' + "x\n" * 30 + '",']
    lines += ['8,"open,', "9,\\N,"]
    columns = {"id": "int", "note": 6, "day": "date"}
    path = write_file(tmp_path, "\n".join(lines))
    load = load_csv(spark, path, columns, CsvDialect(), max_record_bytes=50)
    assert sorted(rows_of(load.loaded.drop("file_name"))) == [
        (1, 2, 3, 1, "a\nb", date(2024, 2, 1)),
        (3, 5, 5, 3, "kept", None),
        (4, 6, 6, 4, "kept", None),
        (10, 42, 42, 9, None, None),
    ]
    assert sorted(rows_of(load.rejected.drop("file_name"))) == [
        (2, 4, 4, "malformed", '2,"never closed,'),
        (5, 7, 7, "too_long", "5,far too wide,"),
        (6, 8, 8, "bad_value", '6,"",31/31/2024'),
        (7, 9, 9, "malformed", ""),
        (8, 10, 40, "too_long", None),
        (9, 41, 41, "malformed", '8,"open,'),
    ]
    assert load.counts == {"loaded": 4, "malformed": 3, "too_long": 2, "bad_value": 1}


def test_reload_replaces_both_tables_and_header_only_file_yields_no_rows(
    spark, tmp_path
):
    for content in ("a,A,record_no\n1,2,3\nbad\n", "a,A,record_no\n"):
        main(
            [
                "load",
                "--input",
                write_file(tmp_path, content),
                "--output",
                str(tmp_path / "out"),
            ]
        )
    first, latest = (
        Publication(spark, tmp_path / "out").edition(version) for version in (1, None)
    )
    assert first.read("loaded").columns[4:] == ["a", "A (2)", "record_no (2)"]
    assert (first.notes["counts"]["malformed"], first.read("quarantine").count()) == (
        1,
        1,
    )
    assert latest.read("loaded").count() == latest.read("quarantine").count() == 0


def test_files_are_read_in_order_and_unclosed_quotes_do_not_span_files(spark, tmp_path):
    write_file(tmp_path, 'v\n1\n"open\n', "part 9.csv")
    write_file(tmp_path, "", "part 10.csv")
    (tmp_path / "part 11.csv.gz").write_bytes(gzip.compress(b'v\n"2\n2"\n3'))
    load = read_csv_in_order(spark, str(tmp_path))
    assert rows_of(load.loaded.orderBy(FILE_ORDER).drop(FILE_ORDER)) == [
        ("part 9.csv", 2, 2, "1"),
        ("part 11.csv.gz", 2, 3, "2\n2"),
        ("part 11.csv.gz", 4, 4, "3"),
    ]
    write_file(tmp_path, "other\n4\n", "part 12.csv")
    with pytest.raises(ValueError, match="one readable header"):
        read_csv_in_order(spark, str(tmp_path))


def test_write_csv_output_round_trips(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices('a,"\\ \n\r\t#\x00\ufeff', k=n % 5)) for n in range(400)
    ]
    rows = list(zip(texts, reversed(texts)))
    write_csv(make_df(spark, "a string, b string", rows), str(tmp_path))
    loaded_df = read_csv_in_order(spark, str(tmp_path)).loaded
    assert to_multiset(loaded_df.select("a", "b").fillna("")) == to_multiset(rows)


def test_pivot_preserves_file_order_and_quarantines_bad_records(spark, tmp_path):
    lines = [f'{n % 3},k{n % 2},"value\n{n}"' for n in range(40, 0, -1)]
    path = write_file(tmp_path, "\n".join(["the.id,key,value", "too,few", *lines]))
    wide_path = str(tmp_path / "wide")
    quarantine_path = str(tmp_path / "held")
    pivot_args = ["the.id"], "key", "value"
    assert CsvRecords.scan(spark, path, STANDARD).split_count > 5
    with pytest.raises(ValueError, match="1 records"):
        pivot_csv(spark, path, wide_path, *pivot_args)
    assert pivot_csv(
        spark, path, wide_path, *pivot_args, quarantine_path=quarantine_path
    ) == [wide_path]
    assert rows_of(read_csv(spark, wide_path, ordinal="n").orderBy("n").drop("n")) == [
        ("1", "value\n4", "value\n1"),
        ("0", "value\n6", "value\n3"),
        ("2", "value\n2", "value\n5"),
    ]
    assert spark.read.parquet(quarantine_path).first().record_text == "too,few"


def test_map_supports_multiline_records_when_enabled(spark, tmp_path):
    lines = ["header", 'Exam,Lamp,,12,A,Iris,C#12,,"agreed', 'by both"']
    lines += ["Exam,Lamp,,13,A,Lens,C#13,,"]
    path = write_file(tmp_path, "\r\n".join(lines))
    settings = Settings(multi_line_maps=True)
    single_line_df = jobs.concept_map_load(spark, {}, map_file=path)
    assert to_multiset(single_line_df.select("load_status")) == {
        ("malformed",): 2,
        ("loaded",): 1,
    }
    multiline_df = jobs.concept_map_load(spark, {}, map_file=path, settings=settings)
    comments = dict(rows_of(multiline_df.select("line_no", "map_comment")))
    assert comments == {2: "agreed\r\nby both", 4: None}
    chart = {
        "clinical_event": make_form(1, ("Iris", 12, "Blue")),
        "encntr_alias": make_visit_aliases((1, "V1")),
    }
    source = tables(spark, person=[make_patient(1, "M1")], **chart)
    assert (
        jobs.convert_forms_year(spark, source, map_file=path, settings=settings).count()
        == 1
    )


def test_materialize_map_writes_and_counts_in_one_spark_job(spark):
    lines = make_map_lines((12, "Iris"), (13, "Lens"), (14, "x" * 41), (15, "one,more"))
    raw_lines_df = tables(spark, concept_map_line=lines)["concept_map_line"]
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    initial_job_count = get_job_count()
    _, counts = materialize_map(raw_lines_df)
    assert counts == {"loaded": 2, "malformed": 1, "too_long": 1, "bad_value": 0}
    assert get_job_count() == initial_job_count + 1
