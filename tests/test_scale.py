"""Query plan properties that determine whether jobs scale on a cluster."""

import re
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    explode,
    lit,
    sequence,
    when,
    xxhash64,
)

from sitetally import (
    REPORTS,
    Period,
    Tables,
    run_report,
    runtime,
    write_bundle,
    write_feed,
)
from sitetally.drilldown.traffic import hit_sessions
from sitetally.operators.graphs import solve_weighted_sums
from sitetally.operators.lookups import with_placement
from sitetally.operators.pageviews import count_pageviews, counted_pageviews
from sitetally.operators.segments import indexed_sessions
from sitetally.operators.sessions import slot_fragments
from sitetally.operators.spellings import cluster_spellings
from sitetally.plans.custom import custom_reports
from sitetally.plans.engagement import goal_completions, session_timeout_sensitivity
from sitetally.plans.mediums import clean_medium
from sitetally.runtime import materialize, releasing_intermediates, get_shared_folder
from sitetally.stores.ad_lines import AdLineStore
from sitetally.stores.hits import HitStore
from sitetally.stores.sessions import SessionStore
from tests.small_world import SMALL_DATASET
from tests.support import (
    brand,
    extract,
    make_df,
    hit,
    rows_of,
    sample_folder,
    settings,
    make_tables,
)

# Lower the size thresholds so Spark plans a few megabytes as it would terabytes on a cluster.
SCALED_DOWN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_file_scans(plan: str, table: str = "hits.parquet") -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and table in line]


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan_and_init(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan_and_init)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans


def replicate_rows(df, num_copies: int):
    return df.withColumn("copy", explode(sequence(lit(1), lit(num_copies))))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_forced_broadcasts_and_single_partitions(spark, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            run_report(Tables(spark, sample_folder("sf0.001")), name)
        )
    assert not any(node in plan for node in ("Broadcast", "Python", "SinglePartition"))


def test_period_filter_is_pushed_down_and_columns_are_pruned(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            run_report(Tables(spark, sample_folder("sf0.001")), "medium")
        )
    scans = [line for line in plan.splitlines() if "hits.parquet" in line]
    assert scans and all(
        "GreaterThanOrEqual(ts,2017-10-01T00:00)" in scan for scan in scans
    )
    assert not any("keyword" in scan or "page_title" in scan for scan in scans)


def test_brand_filter_is_pushed_down(spark, awkward_folder):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            run_report(Tables(spark, awkward_folder), "overview", brands=["site 2"])
        )
    scans = [line for line in plan.splitlines() if "hits.parquet" in line]
    assert scans and all("EqualTo(view_id,2)" in scan for scan in scans)


def test_bot_hits_are_aggregated_by_slot_before_sorting_by_visitor(spark):
    bot_hits = replicate_rows(
        make_df(spark, "hits", [hit(1, "10-05 00:00")]), 86_399
    ).withColumns(
        {"hit_id": col("copy"), "ts": col("ts") + col("copy").cast("interval second")}
    )
    slots = slot_fragments(bot_hits.unionByName(bot_hits))
    assert tuple(slots.agg(count("*"), F.sum("hit_count")).first()) == (288, 86_399)


def test_lookup_too_large_to_broadcast_uses_skew_join_for_hot_key(spark):
    ad = when(col("id") % 3 > 0, "(not set)").otherwise(col("id").cast("string"))
    df = spark.range(60_000, numPartitions=8).select(
        xxhash64("id"), ad.alias("ad_content")
    )
    placements = spark.range(1000).selectExpr(
        "string(id) AS placement_id", "'x' AS placement"
    )
    with settings(spark, SCALED_DOWN_SETTINGS):
        joined = with_placement(df, placements)
        assert len(joined.collect()) == 60_000
        assert "skew=true" in get_executed_plan(joined)


def test_clean_medium_avoids_self_join_on_long_tail_of_typos(spark):
    """A self-join of these 100,000 mediums would produce ten billion rows."""
    typos = replicate_rows(
        make_df(spark, "traffic_extracts", [extract("typo", 1)]), 100_000
    ).withColumns(
        {"row_id": -col("copy").cast("long"), "medium": concat("medium", "copy")}
    )
    tables = make_tables(
        spark,
        traffic_extracts=[extract("email", 150_000)],
        allowed_mediums=[{"medium": "email"}],
    )
    extracts = tables.traffic_extracts.unionByName(typos.drop("copy"))
    cleaned = clean_medium(spark, tables.replacing(traffic_extracts=extracts))
    assert rows_of(cleaned, "medium", "sessions") == [("email", 250_000)]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_only_intermediates_created_inside_context_are_released(spark):
    outer_df = materialize(spark.range(3))
    with releasing_intermediates():
        files = materialize(spark.range(3)).inputFiles()
    assert files and not any(Path(urlparse(path).path).exists() for path in files)
    assert outer_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    cluster_spark = Mock()
    cluster_spark.conf.get.return_value = None
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_spark)


@pytest.mark.parametrize("write", [write_bundle, write_feed])
def test_bundle_or_feed_scans_period_three_times(
    spark, awkward_folder, tmp_path, written_plans, write
):
    initial_paths = set(Path(get_shared_folder(spark)).iterdir())
    write(Tables(spark, awkward_folder), Period.month("201710"), str(tmp_path))
    scans = find_file_scans("\n".join(written_plans))
    assert (
        sum("GreaterThanOrEqual(ts,2017-10-01" in scan for scan in scans)
        == 3
        == len(scans) - 1
    )
    assert set(Path(get_shared_folder(spark)).iterdir()) == initial_paths


def test_goals_and_referrals_sessionize_once(spark, awkward_folder, written_plans):
    tables = Tables(spark, awkward_folder)
    results = goal_completions(spark, tables), run_report(
        tables, "partner_a", with_referrals=True
    )
    assert [len(find_file_scans(plan)) for plan in written_plans] == [2, 3]
    assert [len(find_file_scans(get_executed_plan(result))) for result in results] == [
        1,
        0,
    ]


def test_distinct_hits_skip_deduplication(spark, awkward_folder, written_plans):
    tables = Tables(spark, awkward_folder)
    report = run_report(tables.with_distinct_hits(tables.hits.distinct()), "medium")
    assert len(find_file_scans(get_executed_plan(report))) == 1
    assert rows_of(report) == rows_of(run_report(tables, "medium"))


def test_exclusion_scan_reads_only_views_with_an_exclusion(
    spark, awkward_folder, written_plans
):
    scans = find_file_scans(
        get_executed_plan(run_report(Tables(spark, awkward_folder), "pages"))
    )
    filters = [re.search(r"(Not\()?In\(view_id, \[1,4,5\]", scan)[1] for scan in scans]
    assert sorted(filters, key=bool) == [None, None, "Not("]


def test_custom_reports_push_down_filters_and_prune_columns(
    spark, awkward_folder, written_plans
):
    definition = {**SMALL_DATASET["report_definitions"][0], "metrics": ["sessions"]}
    definitions = make_df(spark, "report_definitions", [definition])
    report = custom_reports(
        spark, Tables(spark, awkward_folder, report_definitions=definitions)
    )
    scans = find_file_scans(get_executed_plan(report))
    for predicate in (
        "EqualTo(view_id,1)",
        "GreaterThanOrEqual(ts,2017-10-01",
        "(ts,2017-10-31T23",
    ):
        assert scans and all(
            predicate in scan and "keyword" not in scan for scan in scans
        )


def test_ad_line_lookup_pushes_down_batch_id_range(
    spark, tmp_path, written_plans, monkeypatch
):
    store = AdLineStore(spark, str(tmp_path))
    lines = SMALL_DATASET["ad_stats"]
    store.apply(make_df(spark, "ad_stats", lines[:4]), "first")
    df_class, plans = type(spark.range(0)), []
    collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: plans.append(get_executed_plan(df)) or collect(df),
    )
    store.apply(make_df(spark, "ad_stats", lines[4:]), "second")
    (scan,) = find_file_scans("\n".join(plans + written_plans), "/ad_lines/")
    assert "GreaterThanOrEqual(stat_id,4)" in scan


def test_joins_by_slot_use_skew_join_for_hot_slot(spark):
    visitor_id = when(col("id") % 3 > 0, 1).otherwise(col("id"))
    base_hit = {**hit(1, "10-05 10:00", page_title="x"), "goal_no": 0}
    hits = materialize(
        spark.range(60_000, numPartitions=8)
        .withColumns({name: lit(value) for name, value in base_hit.items()})
        .withColumns({"hit_id": xxhash64("id"), "visitor_id": visitor_id})
        .withColumn("ts", col("ts").cast("timestamp_ntz"))
        .withColumn("page_path", when(col("id") == 0, "/hcp/").otherwise("/"))
    )
    tables = make_tables(spark, brands=[brand(exclude_path="/hcp/")]).replacing(
        hits=hits
    )
    sessions = materialize(indexed_sessions(tables))
    with settings(spark, SCALED_DOWN_SETTINGS):
        pageviews = counted_pageviews(hits, broadcast(tables.brands), sessions=sessions)
        counts = count_pageviews(pageviews, ["page"])
        sessionized = hit_sessions(spark, tables)
        assert (
            rows_of(counts) == [("/", 59_999)] and len(sessionized.collect()) == 60_000
        )
        assert "skew=true" in get_executed_plan(
            counts
        ) and "skew=true" in get_executed_plan(sessionized)


def test_iterative_solver_retains_bounded_number_of_intermediates(spark, monkeypatch):
    shared_dir = Path(get_shared_folder(spark))
    table_counts = []
    original_store = runtime._store
    initial_paths = set(shared_dir.iterdir())

    def count_and_store(*args):
        table_counts.append(len(set(shared_dir.iterdir()) - initial_paths))
        return original_store(*args)

    monkeypatch.setattr(runtime, "_store", count_and_store)
    nodes = spark.range(2).selectExpr("1 AS view_id", "id AS node", "1 AS seed")
    edges = nodes.selectExpr(
        "view_id", "node AS src", "1 - node AS dst", "0.4D AS weight"
    )
    values = [row.value for row in solve_weighted_sums(nodes, edges).collect()]
    assert (
        values == pytest.approx([1 / 0.6] * 2)
        and len(table_counts) > 5
        and max(table_counts) == 3
    )


def test_concurrently_created_intermediates_are_released_on_context_exit(spark):
    with releasing_intermediates():
        (files,) = runtime.run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
    assert files and not any(Path(urlparse(path).path).exists() for path in files)


def test_hit_store_shuffles_once_on_load_and_never_on_erase(
    spark, tmp_path, written_plans
):
    store = HitStore(spark, str(tmp_path))
    hits = [hit(visitor, "10-05 10:00") for visitor in (1, 2, 2)]
    brands = broadcast(make_df(spark, "brands", [brand()]))
    store.load(make_df(spark, "hits", hits * 3), brands, "first")
    store.erase(spark.range(1, 2).toDF("visitor_id"))
    load_shuffles, _, erase_shuffles = (
        len(re.findall(r"\bExchange", plan)) for plan in written_plans
    )
    assert (load_shuffles, erase_shuffles) == (1, 0)
    assert rows_of(store.read()) == rows_of(make_df(spark, "hits", hits[1:]))


def test_timeout_sensitivity_reuses_exchange_without_exploding_slots(spark):
    hits = [hit(1, f"10-05 10:{minute}") for minute in ("00", "05", "20")]
    metrics = session_timeout_sensitivity(
        spark, make_tables(spark, hits=hits * 2), (15, 5, 5)
    )
    assert rows_of(metrics) == [(1, 5, 2, 1, 1, 300), (1, 15, 1, 0, 1, 1200)]
    assert "Generate" not in get_executed_plan(
        metrics
    ) and "ReusedExchange" in get_executed_plan(metrics)


def test_graph_iterations_do_not_broadcast(spark, written_plans):
    nodes = spark.range(3).selectExpr("1 AS view_id", "id AS node", "1 AS seed")
    edges = nodes.selectExpr(
        "view_id", "node AS src", "node + 1 AS dst", "0.5D AS weight"
    )
    solved = solve_weighted_sums(nodes, edges.where("dst < 3"))
    assert rows_of(solved) == [(1, 0, 1.0), (1, 1, 1.5), (1, 2, 1.75)]
    assert not any(
        "Broadcast" in plan for plan in [*written_plans, get_executed_plan(solved)]
    )


def test_spelling_deletion_variants_are_not_broadcast(spark, written_plans):
    spellings = [(1, "spring"), (1, "sprint"), (1, "sprints"), (1, "autumn")]
    clusters = cluster_spellings(
        spark.createDataFrame(spellings, "view_id long, spelling string"), 6
    )
    assert rows_of(clusters.groupBy("group_id").count(), "count") == [(1,), (3,)]
    assert not any(
        "Broadcast" in plan for plan in [*written_plans, get_executed_plan(clusters)]
    )


def test_changed_sessions_are_detected_without_joining_on_all_columns(
    spark, tmp_path, written_plans
):
    store = SessionStore(spark, str(tmp_path))
    initial_hits = [
        hit(visitor, f"10-05 {hour}:00") for visitor in (1, 2) for hour in (10, 12)
    ]
    store.apply(make_df(spark, "hits", initial_hits), "first")
    late_hits = [hit(1, "10-05 12:00"), hit(2, "10-05 11:00"), initial_hits[0]]
    store.apply(make_df(spark, "hits", late_hits), "late")
    assert rows_of(
        store.read(), "visitor_id", "session_seq", "hit_count", "changed_in"
    ) == [
        (1, 1, 1, 1),
        (1, 2, 2, 2),
        (2, 1, 1, 1),
        (2, 2, 1, 2),
        (2, 3, 1, 2),
    ]
    assert not any(re.search("Join .*landing_page", plan) for plan in written_plans)
