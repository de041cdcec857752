from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from ringtally.functions import clock, numeric, text
from ringtally.functions.ranges import COARSE_RANGES, FINE_RANGES, MERGED_RANGES
from ringtally.schemas import BIGINT, TEXT, struct
from ringtally.session import overridden
from tests.rows import at, make_df, values


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_wall_clock_arithmetic_ignores_session_time_zone(spark, zone):
    new_york_dst_gap_time = datetime(2024, 3, 10, 2, 31, 0, 5)
    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        time_col = clock.timestamp_lit(new_york_dst_gap_time)
        assert evaluate(
            spark,
            clock.from_micros(clock.to_micros(time_col)),
            clock.floor_time(time_col, 30 * clock.MINUTE),
            clock.seconds_between(
                clock.timestamp_lit(datetime(2024, 3, 10, 1, 59)), time_col
            ),
            clock.week_start(time_col),
        ) == (
            new_york_dst_gap_time,
            datetime(2024, 3, 10, 2, 30),
            1920,
            date(2024, 3, 4),
        )


@pytest.mark.parametrize(
    ("start", "end", "seconds"),
    [
        ("10:00:00.9", "10:00:01.1", 1),
        ("10:00:00.1", "10:00:00.9", 0),
        ("10:00:05", "10:00:03.9", -2),
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00.5", 1),
    ],
)
def test_seconds_between_counts_boundaries_crossed(spark, start, end, seconds):
    diff_col = clock.seconds_between(
        clock.timestamp_lit(at(start)), clock.timestamp_lit(at(end))
    )
    assert evaluate(spark, diff_col) == (seconds,)


def test_means_truncate_toward_zero(spark):
    totals = [(-2, 3), (0, 0), (2, 3), (9 * 10**18, 7 * 10**11)]
    df = make_df(
        spark, [{"t": t, "n": n} for t, n in totals], struct(t=BIGINT, n=BIGINT)
    )
    means_df = df.withColumns(
        {
            "exact": numeric.six_decimal_mean("t", "n"),
            "whole": numeric.integer_mean("t", "n"),
        }
    )
    assert [row[1:] for row in values(means_df, "t", "exact", "whole")] == [
        (Decimal("-0.666666"), 0),
        (None, None),
        (Decimal("0.666666"), 0),
        (Decimal("12857142.857142"), 12857142),
    ]


def test_fold_case_preserves_accents_leading_spaces_and_tabs(spark):
    folded = (text.fold_case(lit(name)) for name in (" ÍÑIGO  ", "A\t", "\\N"))
    assert evaluate(spark, *folded) == (" íñigo", "a\t", "\\n")


def test_fingerprint_distinguishes_null_positions(spark):
    pairs = [("x", None), (None, "x"), ("x", ""), ("", "x"), ("x", None)]
    df = make_df(spark, [{"a": a, "b": b} for a, b in pairs], struct(a=TEXT, b=TEXT))
    assert df.select(*text.fingerprint(["a", "b"])).distinct().count() == 4


def test_merged_ranges_cover_expected_fine_ranges():
    assert (len(FINE_RANGES), len(COARSE_RANGES)) == (14, 8)
    assert {
        m.name: [f.name for f in FINE_RANGES if m.covers(f)] for m in MERGED_RANGES
    } == {
        "21_30": ["21_25", "26_30"],
        "31_60": ["31_40", "41_50", "51_60"],
        "over_120": ["121_180", "181_240", "241_300", "over_300"],
    }
