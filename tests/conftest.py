import pytest

from sitetally import build_spark
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_spark(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Any accidental Cartesian product fails its test.
            "spark.sql.crossJoin.enabled": "false",
            # This time zone has a DST transition in the sample period; it must not affect results.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)
