"""Test that the delivery log deduplicates IDs across many batches."""

import pytest
from pyspark.sql.functions import col, lit

from sitetally.sources.stored_table import StoredTable, generate_batch_name
from sitetally.stores.deliveries import DeliveryLog
from tests.support import rows_of


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, f"{tmp_path}/rows", lit("all"), shuffle=False)


@pytest.fixture
def deliver(spark, tmp_path, table, monkeypatch):
    """Return a function that loads a range of IDs, each with a distinct arrival date.

    With ``simulate_failure``, the batch is logged but never appended to the table.
    """
    monkeypatch.setattr(DeliveryLog, "fan_in", 2)

    def load_batch(start: int, end: int, simulate_failure: bool = False) -> None:
        arrival_expr = (
            "CAST(DATE '2017-10-01' + CAST(id AS INT) AS TIMESTAMP_NTZ) AS arrival"
        )
        log = DeliveryLog(table, f"{tmp_path}/log", "id", "arrival")
        new_df = log.admit(
            spark.range(start, end, numPartitions=1).selectExpr("id", arrival_expr)
        )
        if not simulate_failure:
            table.append(new_df, generate_batch_name())

    return load_batch


def test_detects_duplicates_after_log_compaction(spark, tmp_path, table, deliver):
    for start in range(0, 12, 2):
        deliver(start, start + 2)
    deliver(12, 14, simulate_failure=True)
    deliver(1, 15)
    assert rows_of(table.read(), "id") == [(n,) for n in range(15)]
    partitions = StoredTable(spark, f"{tmp_path}/log", col("filed_as")).partitions()
    assert sorted(name.count("_f") for name in partitions) == [0, 1, 2]


def test_failed_and_empty_batches_do_not_drop_later_rows(table, deliver):
    deliver(0, 2, simulate_failure=True)
    for start, end in [(0, 0), (5, 7), (0, 6), (6, 8)]:
        deliver(start, end)
    assert rows_of(table.read(), "id") == [(n,) for n in range(8)]
