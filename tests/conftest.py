from __future__ import annotations

import os

import pytest

from tests import samples
from tests.models import ModelInputRecorder
from tramline.session import get_session, setting

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return samples.write_source_tables(
        tmp_path_factory.mktemp("awkward"), samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return samples.write_source_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small_data", "awkward_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def writer(tmp_path):
    return ModelInputRecorder(tmp_path / "writer")


@pytest.fixture
def encoder(tmp_path):
    return ModelInputRecorder(tmp_path / "encoder")


@pytest.fixture
def plan_of(capsys):
    def get_query_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_query_plan


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to exercise the join strategy used for large tables."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so groups span partition boundaries in small shuffles."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
