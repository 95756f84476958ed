import pytest

from sitetally.plans.mediums import (
    clean_medium,
    clean_medium_conserving,
    reallocation_audit,
)
from tests.support import extract, rows_of, make_tables

ALLOWED_MEDIUMS = [{"medium": medium} for medium in ("direct", "email", "social")]
GRID_COLUMNS = ("medium", "device", "sessions", "users")


def make_extract_tables(spark, *extracts):
    return make_tables(
        spark, traffic_extracts=extracts, allowed_mediums=ALLOWED_MEDIUMS
    )


def test_reallocation_rounds_half_to_even_drops_unmatched_and_zero_fills_grid(spark):
    tables = make_extract_tables(
        spark,
        extract("email", 30, 20),
        extract("direct", 10, 20),
        extract("emial", 10, 5),
        extract("social", 4, 4, source="b", device="mobile"),
        extract("typo", 7, 7, source="c", device="tablet"),
    )
    assert rows_of(clean_medium(spark, tables), *GRID_COLUMNS) == [
        ("direct", "desktop", 12, 22),
        ("direct", "mobile", 0, 0),
        ("email", "desktop", 38, 22),
        ("email", "mobile", 0, 0),
        ("social", "desktop", 0, 0),
        ("social", "mobile", 4, 4),
    ]
    audit = rows_of(reallocation_audit(spark, tables))
    assert audit == [("site 1", 61, 44, 17, 7, 10, 0, 0, 7 / 61)]


@pytest.mark.parametrize("recipients, sessions", [("other", 11), ("allowed", 14)])
def test_unknown_mediums_receive_allocations_unless_excluded(
    spark, recipients, sessions
):
    tables = make_extract_tables(
        spark, extract("email", 6), extract("x", 2), extract("y", 6)
    )
    assert rows_of(clean_medium(spark, tables, recipients=recipients), "sessions") == [
        (sessions,)
    ]


@pytest.mark.parametrize("pooled, sessions", [(False, 5), (True, 7)])
def test_pooling_prevents_rounding_loss_for_small_donors(spark, pooled, sessions):
    donors = [extract("typo", 1) for _ in range(4)]
    tables = make_extract_tables(
        spark, extract("email", 5), extract("direct", 5), *donors
    )
    assert (
        rows_of(clean_medium(spark, tables, pooled=pooled), "sessions")
        == [(sessions,)] * 2
    )


def test_largest_remainder_allocation_preserves_totals(spark):
    tables = make_extract_tables(
        spark,
        *(extract(medium, 1, 0) for medium in ("social", "email", "direct")),
        extract("typo", 2, 9),
    )
    assert rows_of(clean_medium_conserving(spark, tables), *GRID_COLUMNS) == [
        ("(unassigned)", "desktop", 0, 9),
        ("direct", "desktop", 2, 0),
        ("email", "desktop", 2, 0),
        ("social", "desktop", 1, 0),
    ]
