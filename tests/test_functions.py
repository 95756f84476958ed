from datetime import date

import pytest
from pyspark.sql.functions import col, lit, split

from sitetally.functions.figures import rounded_share
from sitetally.functions.text import (
    clean_url,
    contains_ignoring_case,
    is_digits,
    matches,
    matches_any_ignoring_case,
)
from sitetally.functions.times import (
    from_instant,
    seconds_between,
    to_instant,
    parse_date,
)
from sitetally.periods import Period


def assert_maps(spark, expression, cases: dict) -> None:
    input_df = spark.createDataFrame(
        [(text,) for text in cases], "text string"
    ).coalesce(1)
    assert dict(input_df.select("text", expression).collect()) == cases


def test_clean_url(spark):
    cases = {
        "/About/": "/about",
        "/a//b///": "/a//b",
        "/faq?x=/y/#z": "/faq",
        "/faq#a?b": "/faq",
        "///": "/",
        "?q": "/",
        "": "/",
        " /É%20 ": " /é%20 ",
        None: "(not set)",
    }
    assert_maps(spark, clean_url("text"), cases)
    assert_maps(spark, clean_url(clean_url("text")), cases)


def test_is_digits_accepts_only_ascii_digits(spark):
    cases = {"007": True, "": False, "1\n": False, " 1": False, "١": False, None: False}
    assert_maps(spark, is_digits("text"), cases)


def test_text_predicates(spark):
    has_literal = contains_ignoring_case("text", lit("A.É"))
    assert_maps(spark, has_literal, {"xa.éx": True, "abé": False, None: False})
    assert_maps(
        spark, matches("text", "Vid.o"), {"a Video": True, "video": False, None: False}
    )
    matches_any = matches_any_ignoring_case("text", ("CPM", r"^\d"))
    assert_maps(
        spark, matches_any, {"Paid-Cpm": True, "1a": True, "a1": False, None: False}
    )


def test_parse_date(spark):
    cases = {
        "2017-10-1": date(2017, 10, 1),
        "2017-11-31": None,
        "2017-10": None,
        None: None,
    }
    assert_maps(spark, parse_date("text"), cases)


def test_seconds_between_floors_timestamps_and_ignores_dst(spark):
    start, end = (split("text", "/")[i].cast("timestamp_ntz") for i in (0, 1))
    cases = {
        "2017-10-05 10:00:00.9/2017-10-05 10:00:01.1": 1,
        "2017-10-05 10:00:00.1/2017-10-05 10:00:00.9": 0,
        "2017-10-01 01:30:00/2017-10-01 03:30:00": 7200,
        "1969-12-31 23:59:59.5/1970-01-01 00:00:00.5": 1,
    }
    assert_maps(spark, seconds_between(start, end), cases)


def test_instant_round_trip_floors_to_interval(spark):
    floored = from_instant(to_instant(col("text").cast("timestamp_ntz"), 600)).cast(
        "string"
    )
    assert_maps(spark, floored, {"2017-10-01 02:39:59.9": "2017-10-01 02:30:00"})


def test_rounded_share_rounds_half_to_even(spark):
    operands = (split("text", " ")[i].cast("long") for i in range(3))
    assert_maps(
        spark,
        rounded_share(*operands),
        {"1 4 10": 2, "3 4 10": 8, "1 2 1": 0, "0 0 9": 0},
    )


def test_periods():
    assert (
        Period.of("2017-10-1", "2017-11-30").label("Pages") == "Pages-20171001-20171130"
    )
    assert Period.month("201602") == Period(date(2016, 2, 1), date(2016, 2, 29))
    with pytest.raises(ValueError, match="before it starts"):
        Period.of("2017-10-02", "2017-10-01")
