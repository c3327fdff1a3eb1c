import json
from datetime import datetime

import pytest

from logweave.catalog import QUERIES, get_query_description
from logweave.cli import main
from logweave.graph.shapes import HAS_TAG, TAG
from logweave.plans.graph_task import Warehouse
from tests.odd_tables import make_control_rows


def test_graph_command_requires_task(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["graph", str(tmp_path)])
    assert "--task" in capsys.readouterr().err


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and get_query_description(name) in help_text
        for name in QUERIES
    )


def test_init_loads_control_rows_from_parquet_and_upserts_by_id(
    spark, odd_dir, tmp_path
):
    updated_row = {
        **make_control_rows()[0],
        "source_db": "NEW_DB",
        "last_fetch": "2024-05-01T08:00",
    }
    (tmp_path / "control.json").write_text(json.dumps([updated_row]))
    for control_path in (
        f"{odd_dir}/sync_config.parquet",
        str(tmp_path / "control.json"),
    ):
        main(["init", str(tmp_path), "--control", control_path])
    first_row, *other_rows = Warehouse(spark, str(tmp_path)).logs.control()
    assert (first_row.source_db, first_row.last_fetch) == (
        "NEW_DB",
        datetime(2024, 5, 1, 8),
    )
    assert [row.id for row in other_rows] == list(range(2, 11))
