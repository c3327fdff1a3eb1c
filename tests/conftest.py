from __future__ import annotations

import pytest

from logweave.operators import skew
from logweave.session import build_session
from tests.odd_tables import make_control_rows, write_edge_case_tables
from tests.support import sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        # Allow two attempts per task so tests can inject a failure into the first.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), sync_config=make_control_rows()
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    """Parametrize a test over the sample tables and the small edge-case tables."""
    return sample_dir("sf0.01") if request.param == "sample" else odd_dir


@pytest.fixture
def every_key_is_hot(monkeypatch):
    """Lower the hot-key thresholds so that small tables exercise the salted code paths."""
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 4)
    monkeypatch.setattr(skew, "FANOUT_ROWS_PER_PIECE", 2)
