from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chartferry import Settings
from chartferry.functions import packed, text, times
from tests.support import make_df, rows_of

# Falls in the daylight saving gap, so it does not exist in the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate the expression over a column ``x`` of the given values and return the results."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in rows_of(df.select(expression))]


def test_settings_offsets_use_midnight_and_calendar_months():
    settings = Settings(as_of=datetime(2024, 11, 30, 8, 15))
    assert settings.days_from_today(-30) == datetime(2024, 10, 31)
    assert settings.months_ago(9) == datetime(2024, 2, 29, 8, 15)
    assert settings.months_ago(11) == datetime(2023, 12, 30, 8, 15)


def test_settings_rejects_timezone_aware_as_of():
    with pytest.raises(ValueError, match="without a zone"):
        Settings(as_of=datetime(2025, 1, 1, tzinfo=timezone.utc))


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.hour_start, datetime(2024, 3, 10, 2)),
        (times.month_start, date(2024, 3, 1)),
    ],
)
def test_truncation_ignores_daylight_saving(spark, function, expected):
    assert evaluate(spark, function("x"), [DST_GAP_TIME, None], "timestamp_ntz") == [
        expected,
        None,
    ]


def test_seconds_between_ignores_daylight_saving(spark):
    later = datetime(2024, 3, 10, 3, 30, 0, 1)
    pairs = make_df(spark, "a timestamp_ntz, b timestamp_ntz", [(later, DST_GAP_TIME)])
    assert rows_of(pairs.select(times.seconds_between("a", "b"))) == [
        (Decimal("-3600.000001"),)
    ]


def test_parse_numeric_code(spark):
    valid = {"12": 12, " 12.00 ": 12, "007": 7, "9" * 18: int("9" * 18)}
    invalid = ["9" * 19, "12.5", "12.", "-1", "1e3", "TBD", "", "12\n", "١٢", None]
    actual = evaluate(spark, text.parse_numeric_code("x"), [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_only_asterisk_is_a_wildcard(spark):
    values = ["50%_a\\", "50%_a\nb\\", "50x_a\\", "50%xa\\", "50%_A\\", None]
    actual = evaluate(spark, text.matches_wildcard("x", "50%_a*\\"), values)
    assert actual == [True, True, False, False, False, None]


def test_normalize_text_lowercases_ascii_only(spark):
    assert evaluate(spark, text.normalize_text("x", " ."), [". ÉA b. ", "\tA"]) == [
        "Éa b",
        "\ta",
    ]


def test_sql_literals_round_trip_special_characters(spark):
    special_text = 'it\'s \\n ${spark.app.name} \n "x" 100%_\\'
    assert evaluate(spark, F.expr(text.to_sql_literals(special_text)), [""]) == [
        special_text
    ]


def test_packed_values_are_sliced_without_validation(spark):
    values = ["0:2024023013450700", "0:20240", "ab", None]
    dates = evaluate(spark, F.expr(packed.packed_date_sql("x")), values)
    assert dates == ["2024-02-30", "2024-0-", "--", None]
    times_of_day = evaluate(spark, F.expr(packed.packed_time_sql("x")), values)
    assert times_of_day == ["13:45:07", "::", "::", None]


def test_packed_timestamps_are_validated_and_formatted(spark):
    valid = {
        "0:20240310023000": DST_GAP_TIME,
        "0:15821010000000": datetime(1582, 10, 10),
    }
    invalid = [
        "0:20230229000000",
        "0:00000101000000",
        "0:20240101235960",
        "0:2024010100000",
        None,
    ]
    actual = evaluate(spark, packed.parse_packed_timestamp("x"), [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]
    formatted = evaluate(
        spark, packed.format_timestamp("x"), [DST_GAP_TIME], "timestamp_ntz"
    )
    assert formatted == ["03/10/2024 02:30:00"]
