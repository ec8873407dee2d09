"""Test that scratch data uses shared storage and that a run deletes only the files it created."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from tillworks import storage
from tillworks.errors import JobError
from tillworks.sinks.files import Outputs
from tillworks.sources.tables import find


def test_scratch_tables_are_written_to_checkpoint_directory(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )


def test_overwrite_keeps_backup_of_previous_output(spark, output):
    sink = Outputs(spark, output)
    sink.parquet("numbers", spark.range(3))

    assert sink.parquet("numbers", spark.range(5)).count() == 5
    (backup_path,) = Path(output, "_superseded").glob("*/numbers.parquet")
    assert spark.read.parquet(str(backup_path)).count() == 3


def test_failed_write_preserves_previous_output(spark, output):
    sink = Outputs(spark, output)
    sink.parquet("numbers", spark.range(3))

    with pytest.raises(Exception, match="outage"):
        sink.parquet(
            "numbers",
            spark.range(5).where("id < 4 OR raise_error('made-up outage') IS NULL"),
        )
    assert spark.read.parquet(sink.path("numbers.parquet")).count() == 3


@pytest.mark.parametrize("dies", [False, True])
def test_failure_between_renames_leaves_previous_output_readable(
    spark, output, monkeypatch, dies
):
    sink = Outputs(spark, output)
    original_move = storage.move
    sink.parquet("numbers", spark.range(3))

    def failing_move(session, source, destination):
        if destination == sink.path("numbers.parquet") and (dies or "_draft" in source):
            raise OSError("made-up outage")
        original_move(session, source, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(storage, "move", failing_move)
        sink.parquet("numbers", spark.range(5))

    resolved_path = find(spark, output, ["numbers.parquet"])
    assert spark.read.parquet(resolved_path).count() == 3 and (
        dies or resolved_path == sink.path("numbers.parquet")
    )
    assert sink.parquet("numbers", spark.range(7)).count() == 7 and not list(
        Path(output, "_replacing").iterdir()
    )


def test_csv_output_round_trips_exactly(spark, output):
    rng, characters = random.Random(1), 'a",\n\r \t\\#\x00\ufeff\u2028'
    texts = [
        None,
        *("".join(rng.choices(characters, k=rng.randrange(5))) for _ in range(2000)),
    ]
    rows = [
        (text, rng.random() * 10 ** rng.randrange(-9, 12), rng.choice(texts))
        for text in texts
    ]

    stored_df = Outputs(spark, output).csv(
        "texts", spark.createDataFrame(rows, "first string, x double, last string")
    )

    assert Counter(map(tuple, stored_df.collect())) == Counter(rows)


def test_discard_does_not_delete_external_directory(spark, tmp_path):
    storage.discard(spark, str(tmp_path))
    assert tmp_path.exists()
