import shlex

import pyarrow.parquet as pq
import pytest

from sitetally.cli import main
from sitetally.plans.bundle import read_bundles
from sitetally.sources.schemas import SchemaError
from sitetally.stores.placements import PlacementStore
from sitetally.stores.visitors import VisitorStore
from tests.awkward import write_tables
from tests.small_world import SMALL_DATASET
from tests.support import rows_of, sample_folder

DATE_RANGE_ARGS = "--start 2017-9-1 --end 2017-10-31"


@pytest.fixture
def small(tmp_path_factory):
    folder = tmp_path_factory.mktemp("small")
    write_tables(folder, SMALL_DATASET)
    return folder


def run(command: str, out, data=None) -> None:
    main(
        [
            *shlex.split(command),
            f"--data={data or sample_folder('sf0.001')}",
            f"--out={out}",
        ]
    )


def read_output_lines(folder) -> list[str]:
    return sorted(
        line
        for part in folder.rglob("part-*")
        for line in part.read_text().splitlines()
    )


def test_report_from_stores_matches_report_from_raw_log(spark, tmp_path):
    store_dir = tmp_path / "store"
    period_args = "--start 2017-10-1 --end 2017-10-31"
    run(f"report overview {period_args}", tmp_path / "raw")
    run("load hits --batch history", store_dir)
    run(f"load sessions --batch history --hit-store {store_dir}", store_dir)
    run(
        f"report overview {period_args} --session-store {store_dir}",
        tmp_path / "stored",
    )

    name = "Overview-20171001-20171031.csv"
    assert len(read_output_lines(tmp_path / "raw" / name)) > 1
    assert read_output_lines(tmp_path / "stored" / name) == read_output_lines(
        tmp_path / "raw" / name
    )


def test_report_filtered_by_brand_or_medium_preserves_other_rows(
    spark, small, tmp_path, capsys
):
    name = "Overview-20170901-20171031"
    run(f"report overview {DATE_RANGE_ARGS}", tmp_path, small)
    full_report = read_output_lines(tmp_path / f"{name}.csv")
    run(f"report overview {DATE_RANGE_ARGS} --medium cpc", tmp_path, small)
    run(f"report overview {DATE_RANGE_ARGS} --brand 'site 2'", tmp_path, small)
    assert (
        read_output_lines(tmp_path / f"{name}.csv") == full_report
        and len(full_report) == 5
    )
    assert read_bundles(spark, str(tmp_path)).count() == 4

    capsys.readouterr()
    run("outputs", tmp_path, small)
    expected_lines = [
        f"{name}{suffix}.csv: all brands, intact" for suffix in ("-medium-cpc", "")
    ]
    assert capsys.readouterr().out.splitlines() == expected_lines
    assert len(read_output_lines(tmp_path / f"{name}-medium-cpc.csv")) == 2


def test_run_can_be_listed_diffed_and_rolled_back(spark, small, tmp_path, capsys):
    output_dir = tmp_path / "out"
    changes_dir = tmp_path / "changes"
    run(f"report overview {DATE_RANGE_ARGS}", output_dir, small)
    original_rows = rows_of(read_bundles(spark, str(output_dir)))
    run(f"report overview {DATE_RANGE_ARGS}", output_dir)
    capsys.readouterr()
    run("outputs --runs", output_dir)
    _, latest_run, _ = capsys.readouterr().out.splitlines()
    run(f"changes --to {changes_dir}", output_dir)
    assert (
        pq.read_table(changes_dir)["change"].to_pylist().count("removed")
        == len(original_rows)
        == 4
    )
    run(f"undo {latest_run}", output_dir)
    assert rows_of(read_bundles(spark, str(output_dir))) == original_rows


def test_analysis_output_is_named_after_analysis(spark, tmp_path):
    run("analyse medium_rule_usage", tmp_path)
    assert "won_rows" in spark.read.parquet(str(tmp_path / "medium_rule_usage")).columns


def test_analysis_accepts_period_and_brand_options(spark, small, tmp_path):
    period_args = "--period 2017-9-1 2017-9-30 --period 2017-10-01 2017-10-31"
    run(
        f"analyse period_change_drivers {period_args} --brand 'site 2'", tmp_path, small
    )
    result_df = spark.read.parquet(str(tmp_path / "period_change_drivers"))
    assert rows_of(result_df, "brand", "channel", "rate_effect") == [
        ("site 2", "(other)", 1.0)
    ]


def test_rejects_invalid_date(tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("bundle --start 2017-11-01 --end 2017-11-31", tmp_path)
    assert "2017-11-31" in capsys.readouterr().err


def test_brand_index_preserves_goals_and_exclusions_of_known_views(
    spark, small, tmp_path, caplog
):
    (small / "index.csv").write_text(
        "a,b,c\nfirst,1,First\nsecond,2,Second\nthird,3,Third\n"
    )
    run(
        f"report overview {DATE_RANGE_ARGS} --brand-index {small}/index.csv",
        tmp_path,
        small,
    )
    october_df = read_bundles(spark, str(tmp_path)).where("month_of_year = '201710'")
    assert rows_of(october_df, "brand", "sessions", "kpi") == [
        ("first", 3, 1),
        ("second", 1, 1),
    ]
    assert "view 3 (third) is new" in caplog.text and "view 1" not in caplog.text


@pytest.mark.parametrize("command", ["report overview", "bundle", "feed"])
def test_rejects_hit_log_with_missing_column(spark, small, tmp_path, command):
    pq.write_table(
        pq.read_table(small / "hits.parquet").drop("goal_no"), small / "hits.parquet"
    )
    with pytest.raises(SchemaError, match="goal_no should be int but is missing"):
        run(f"{command} {DATE_RANGE_ARGS}", tmp_path, small)


def test_feed_uses_placement_names_loaded_from_exports_folder(spark, small, tmp_path):
    exports_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    exports_dir.mkdir()
    (exports_dir / "new.csv").write_text(
        SMALL_DATASET["placement_exports"][0]["file_text"]
    )
    (exports_dir / "empty.csv").touch()
    run(f"load placements --batch today --exports {exports_dir}", store_dir, small)
    store = PlacementStore(spark, str(store_dir))
    assert (store.rejected.read().count(), store.quarantine.read().count()) == (1, 1)

    run(f"feed {DATE_RANGE_ARGS}", tmp_path / "old", small)
    run(
        f"feed {DATE_RANGE_ARGS} --placement-store {store_dir}", tmp_path / "new", small
    )
    assert [
        ",video," in str(read_output_lines(tmp_path / name)) for name in ("old", "new")
    ] == [True, False]


def test_erase_lists_stale_folders_to_delete(spark, small, tmp_path, capsys):
    (small / "ids.txt").write_text("1\n2\n3\n4\n")
    run("load visitors --batch all", tmp_path, small)
    run(f"erase --visitors {small}/ids.txt", tmp_path, small)
    store = VisitorStore(spark, str(tmp_path))
    assert rows_of(store.read(), "visitor_id") == [(5,), (6,)]
    assert capsys.readouterr().out.split() == store.table.unused_folders() != []
