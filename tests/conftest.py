import pytest

from seasonlake.session import build_session, create_metadata_df
from seasonlake.sinks.lake import open_isolated_lake

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def frame(spark):
    """Return a factory that builds a small DataFrame from a schema and rows."""
    return lambda schema, *rows: create_metadata_df(spark, rows, schema)


@pytest.fixture
def lake(spark, tmp_path):
    return open_isolated_lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def table(lake):
    return lake.table("games")
