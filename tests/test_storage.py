import csv
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from statpanel.session import create_small_df
from statpanel.storage import increments
from statpanel.storage.csv import read_csv, sink_csv
from statpanel.storage.increments import AppendTable, KeyedTable
from statpanel.storage.workspace import scratch_folder, get_shared_folder
from tests.building import snapshot_files
from tests.comparing import assert_rows

SCHEMA = "id bigint, text string"


def rows(spark, *records):
    return create_small_df(spark, records, SCHEMA)


def test_csv_round_trips_special_text_with_spark_and_python_readers(spark, output):
    texts = [
        "01",
        " a ",
        'b, "c"',
        '"',
        "d\\",
        "e\nf",
        "g\r\nh",
        "i\rj",
        '"\0j',
        "Öl",
        "#",
        "null",
    ]
    texts.append("long" * 20_000)
    records = [*enumerate(texts), (98, ""), (99, None)]
    sink_csv({"table": rows(spark, (1, "to be overwritten"))}, output)
    sink_csv({"table": rows(spark, *records).coalesce(1)}, output)

    actual_df = read_csv(spark, str(output / "table"), SCHEMA)
    assert_rows(actual_df, [(key, text or None) for key, text in records])
    [part_file] = (output / "table").glob("*.csv")
    with part_file.open(encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [
            ["id", "text"],
            *([str(k), t or ""] for k, t in records),
        ]


def test_append_table_is_idempotent_and_ignores_uncommitted_increments(spark, output):
    table = AppendTable(spark, str(output), SCHEMA)
    assert_rows(table.read(), [])
    for increment, text in [(0, "a"), (1, "b"), (1, "b"), (2, "cut off")]:
        table.write(rows(spark, (increment, text)), increment)
    (output / "increment=2" / "_SUCCESS").unlink()

    assert_rows(table.read(), [(0, "a"), (1, "b")])
    assert_rows(table.read(before=1), [(0, "a")])


def test_upsert_replaces_rows_without_rewriting_files(spark, output):
    table = KeyedTable(spark, str(output), SCHEMA, ("id",))
    table.upsert(rows(spark, (1, "kept"), (2, "old")), 0)
    files_before = snapshot_files(output)
    table.upsert(rows(spark, (2, "newer"), (3, "new")), 9)
    table.upsert(rows(spark, (2, None)), 10)

    assert_rows(table.read(), [(1, "kept"), (2, None), (3, "new")])
    assert files_before.items() <= snapshot_files(output).items()


def test_compaction_runs_automatically_and_preserves_rows(spark, output, monkeypatch):
    monkeypatch.setattr(increments, "COMPACT_AFTER_INCREMENTS", 2)
    table = KeyedTable(spark, str(output), SCHEMA, ("id",))
    for increment in range(4):
        table.upsert(
            rows(spark, (increment, "own"), (9, f"from {increment}")), increment
        )

    assert_rows(
        table.read(), [*((increment, "own") for increment in range(4)), (9, "from 3")]
    )
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "snapshot=2",
        "increment=3",
    }
    assert_rows(table.read(before=2).filter("id = 9"), [(9, "from 1")])


def test_scratch_folder_is_removed_on_error(spark):
    with pytest.raises(KeyError), scratch_folder(spark) as folder_uri:
        path = Path(urlparse(folder_uri).path)
        assert path.is_dir()
        raise KeyError
    assert path.parent.is_dir() and not path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
