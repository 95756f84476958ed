"""Compare graph analyses with brute-force references, including with salted high-degree nodes."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from sitetally.operators.graphs import EDGES_PER_SALT_BUCKET
from sitetally.plans.attribution import channel_removal_effect
from sitetally.plans.attribution_sql import JOURNEYS
from sitetally.plans.pages import page_click_distance, page_importance
from sitetally.plans.pages_sql import PAGE_ENGAGEMENT, PAGE_TRANSITIONS
from sitetally.plans.quality import campaign_spelling_groups
from tests.support import (
    assert_same_rows,
    goal,
    hit,
    rows_of,
    run_sql,
    sample_folder,
    make_tables,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_folder):
    return awkward_folder if request.param == "awkward" else sample_folder("sf0.001")


def query_grouped_rows(folder: str, sql: str) -> dict:
    groups = defaultdict(list)
    for key, *values in run_sql(folder, sql)[1]:
        groups[key].append(tuple(values))
    return groups


def reference_pagerank(folder: str, damping: float):
    edges_sql = f"SELECT brand, from_url, to_url, moves FROM ({PAGE_TRANSITIONS})"
    for brand, edges in query_grouped_rows(
        folder, f"{edges_sql} WHERE from_url <> to_url"
    ).items():
        pages = sorted({page for edge in edges for page in edge[:2]})
        weights = np.zeros((len(pages), len(pages)))
        for source, target, count in edges:
            weights[pages.index(source), pages.index(target)] = count
        weights[weights.sum(axis=1) == 0] = 1
        transition_matrix = damping * weights / weights.sum(axis=1, keepdims=True) + (
            1 - damping
        ) / len(pages)
        for page, score in zip(
            pages, np.linalg.matrix_power(transition_matrix, 512)[0]
        ):
            yield brand, page, score


def reference_click_distances(folder: str):
    edges = query_grouped_rows(
        folder, f"SELECT brand, from_url, to_url FROM ({PAGE_TRANSITIONS})"
    )
    viewed_pages = query_grouped_rows(
        folder, f"SELECT brand, clean_url FROM ({PAGE_ENGAGEMENT})"
    )
    for brand, pages in viewed_pages.items():
        visited, frontier = {"/": (0, None)}, {"/"}
        while frontier:
            out_edges = sorted(
                (a, b) for a, b in edges[brand] if a in frontier and b not in visited
            )
            for source, target in out_edges:
                visited.setdefault(target, (visited[source][0] + 1, source))
            frontier = {target for _, target in out_edges}
        for (page,) in pages:
            yield brand, page, *visited.get(page, (None, None))


def one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_spelling_groups(folder: str, min_length: int):
    sql = """SELECT view_id, lower(campaign), count(DISTINCT hit_id) FROM hits
             WHERE campaign <> '' GROUP BY ALL"""
    for view_id, rows in query_grouped_rows(folder, sql).items():
        counts = dict(rows)
        groups = {spelling: {spelling} for spelling in counts}
        for a, b in combinations(counts, 2):
            if min(len(a), len(b)) >= min_length and one_edit_apart(a, b):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
        for spelling, group in groups.items():
            _, canonical = min((-counts[member], member) for member in group)
            yield view_id, spelling, counts[spelling], canonical, len(group)


def reference_removal_effects(folder: str):
    sql = f"WITH {JOURNEYS} SELECT brand, channels, converts FROM journeys"
    for brand, journeys in query_grouped_rows(folder, sql).items():
        conversions = sum(converted for _, converted in journeys)
        if not conversions:
            continue
        channels = sorted({channel for path, _ in journeys for channel in path})
        states = [None, True, False, *channels]
        transition_counts = Counter(
            pair
            for path, converted in journeys
            for pair in pairwise([None, *path, converted])
        )
        transition_counts.update([(True, True), (False, False)])
        transition_matrix = np.array(
            [[transition_counts[a, b] for b in states] for a in states], float
        )
        transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
        conversion_prob = np.linalg.matrix_power(transition_matrix, 2**20)[0, 1]
        effects = [
            1
            - np.linalg.matrix_power(
                transition_matrix * [s != removed for s in states], 2**20
            )[0, 1]
            / conversion_prob
            for removed in channels
        ]
        for channel, effect in zip(channels, effects):
            yield brand, channel, effect, conversions * effect / sum(effects)


def test_page_importance(spark, folder):
    assert_same_rows(
        page_importance(spark, folder).collect(), reference_pagerank(folder, 0.85)
    )


def test_page_importance_with_salting(spark, awkward_folder):
    result_df = page_importance(spark, awkward_folder, lane_edges=3)
    assert_same_rows(result_df.collect(), reference_pagerank(awkward_folder, 0.85))


def test_click_distance(spark, folder):
    assert_same_rows(
        page_click_distance(spark, folder).collect(), reference_click_distances(folder)
    )


def test_click_distance_with_salting(spark):
    folder = sample_folder("sf0.001")
    result_df = page_click_distance(spark, folder, lane_edges=3)
    assert_same_rows(result_df.collect(), reference_click_distances(folder))


def test_click_distance_has_no_depth_limit(spark):
    paths = ["/", *(f"/{step}" for step in range(1, 2001))]
    hits = [
        *(hit(1, "10-05 10:00", path) for path in paths),
        hit(2, "10-05 10:00", "/island"),
    ]
    result_df = page_click_distance(spark, make_tables(spark, hits=hits))
    shortest_paths = {
        url: (distance, predecessor)
        for _, url, distance, predecessor in result_df.collect()
    }
    assert shortest_paths["/2000"] == (2000, "/1999") and shortest_paths["/island"] == (
        None,
        None,
    )


@pytest.mark.parametrize("min_length, lane_edges", [(6, EDGES_PER_SALT_BUCKET), (1, 2)])
def test_spelling_groups(spark, folder, min_length, lane_edges):
    result_df = campaign_spelling_groups(spark, folder, min_length, lane_edges)
    assert_same_rows(result_df.collect(), reference_spelling_groups(folder, min_length))


def test_transposition_counts_as_two_edits_and_emoji_as_one(spark):
    campaigns = ["spring", "spring", "sprign", "sprin\U0001f600", "sprin"]
    hits = [hit(1, "10-05 10:00", campaign=campaign) for campaign in campaigns]
    result_df = campaign_spelling_groups(spark, make_tables(spark, hits=hits))
    assert dict(rows_of(result_df, "spelling", "canonical")) == {
        "spring": "spring",
        "sprin\U0001f600": "spring",
        "sprign": "sprign",
        "sprin": "sprin",
    }


def test_removal_effects(spark, folder):
    assert_same_rows(
        channel_removal_effect(spark, folder).collect(),
        reference_removal_effects(folder),
    )


def test_non_converting_channel_has_exactly_zero_removal_effect(spark):
    hits = [
        goal(1, "10-05 10:00", medium="email"),
        hit(2, "10-05 10:00"),
        hit(2, "10-06 10:00"),
    ]
    tables = make_tables(spark, hits=hits, allowed_mediums=[{"medium": "email"}])
    assert rows_of(channel_removal_effect(spark, tables)) == [
        ("site 1", "(other)", 0.0, 0.0),
        ("site 1", "email", 1.0, 1.0),
    ]
