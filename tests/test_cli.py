import inspect
from collections.abc import Mapping, Sequence
from datetime import datetime

import pytest

from chartferry import jobs
from chartferry.cli import main
from chartferry.invocation import parse_option
from chartferry.sources.csv_text import read_csv
from chartferry.streaming.feeds import FeedConfig
from tests.support import assert_matches_definition, to_multiset


@pytest.fixture
def places(awkward_dir, tmp_path):
    return [
        "--input",
        awkward_dir,
        "--output",
        str(tmp_path),
        "--as-of",
        "2025-07-01T12:00",
    ]


def test_list_prints_all_jobs(capsys):
    main(["list"])
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert job_names == [
        name for name, _ in inspect.getmembers(jobs, inspect.isfunction)
    ]


def test_run_applies_options_and_writes_csv(spark, places, tmp_path):
    main(
        [
            "run",
            "bed_attributes",
            *places,
            "--set",
            "floor=2nd Floor",
            "--format",
            "csv",
        ]
    )
    output_df = read_csv(spark, str(tmp_path / "bed_attributes" / "rows"))
    assert set(to_multiset(output_df.select("floor_level"))) == {("2nd Floor",)}


@pytest.mark.parametrize(
    ("assignment", "message"),
    [("weeks=2", "has no option"), ("days=two", "cannot read")],
)
def test_invalid_options_exit_with_error_message(places, assignment, message):
    with pytest.raises(SystemExit, match=message):
        main(["run", "preadmit_worklist", *places, "--set", assignment])


def test_nightly_runs_selected_jobs(spark, places, awkward_dir, tmp_path):
    main(["nightly", *places, "--jobs", "preadmit_worklist"])
    (output_dir,) = tmp_path.glob("*/*/rows")
    assert_matches_definition(
        spark.read.parquet(str(output_dir)), "preadmit_worklist", awkward_dir
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_pivot_converts_long_csv_to_wide(spark, tmp_path, line_end):
    lines = ["ID,Item,Amount", "2,b,old", "1,a,5", '2,b,"n,ew"', ""]
    (tmp_path / "long.csv").write_text(line_end.join(lines), newline="")
    column_args = ["--group-by", "ID", "--key", "Item", "--value", "Amount"]
    main(
        [
            "pivot",
            "--input",
            str(tmp_path / "long.csv"),
            "--output",
            str(tmp_path),
            *column_args,
        ]
    )
    (part_file,) = (tmp_path / "wide").glob("*.csv")
    assert part_file.read_bytes() == b'ID,b,a\n2,"n,ew",\n1,,5\n'


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("555", str, "555"),
        ("none", int | None, None),
        ("2,11", Sequence[str] | None, ["2", "11"]),
        ("2025-01-02", Sequence[datetime], [datetime(2025, 1, 2)]),
        ('[{"a": "1"}]', Sequence[Mapping[str, str]], [{"a": "1"}]),
        ('{"interval": "1 minute"}', FeedConfig, FeedConfig(interval="1 minute")),
    ],
)
def test_parse_option_uses_declared_type(text, kind, value):
    assert parse_option(text, kind) == value
