"""Test that failed writes preserve existing outputs and compaction limits the files read."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from resaleworks.learners.ridge import LinearModel
from resaleworks.operators.features import FittedPreprocessor
from resaleworks.sources.batches import BatchTable
from resaleworks.sources.models import ModelSet
from resaleworks.sources.tables import read_output, replace_table


def test_failed_write_preserves_previous_table(spark, tmp_path):
    output_dir = str(tmp_path)
    replace_table(spark.range(3), output_dir, "numbers")
    failing_df = spark.range(0, 9, 1, 3).filter(
        "id < 8 OR boolean(raise_error('made-up stop'))"
    )
    with pytest.raises(Exception, match="made-up stop"):
        replace_table(failing_df, output_dir, "numbers")
    assert read_output(spark, output_dir, "numbers").count() == 3
    replace_table(spark.range(5), output_dir, "numbers")
    assert read_output(spark, output_dir, "numbers").count() == 5


def test_failed_save_preserves_previous_models(spark, tmp_path):
    def build_model(intercept):
        return LinearModel(
            FittedPreprocessor(1, [], [], [], {}, {}, 0.0), intercept, []
        )

    def fail_save(*_):
        raise RuntimeError("made-up stop")

    original = ModelSet(
        {"price": build_model(1.0), "shipping": build_model(2.0)}, {"run": 1}
    )
    original.save(spark, str(tmp_path))
    failing = ModelSet(
        {"price": build_model(3.0), "shipping": SimpleNamespace(save=fail_save)},
        {"run": 2},
    )
    with pytest.raises(RuntimeError, match="made-up stop"):
        failing.save(spark, str(tmp_path))
    assert ModelSet.load(spark, str(tmp_path)) == original
    updated = ModelSet({"price": build_model(4.0)}, {"run": 3})
    updated.save(spark, str(tmp_path))
    assert ModelSet.load(spark, str(tmp_path)) == updated


def test_compaction_limits_input_file_count(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint", keys=["id"])
    file_counts = {}
    for batch in range(1, 51):
        table.write(spark.range(batch, batch + 1, numPartitions=1), batch)
        if batch in (5, 50):
            file_counts[batch] = len(table.read().inputFiles())
    assert file_counts == {5: 2, 50: 5}
    assert sorted(table.read().collect()) == [(batch, batch) for batch in range(1, 51)]
    assert sorted(table.read(before=23).collect()) == [
        (batch, batch) for batch in range(1, 23)
    ]


def test_upserts_keep_latest_row_after_interrupted_compaction(spark, tmp_path):
    (tmp_path / "_runs/0-3-1").mkdir(parents=True)
    (tmp_path / "_runs/0-3-1/part-0.parquet").write_text("half a file")
    table = BatchTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], upserts=True
    )
    for batch in range(6):
        table.write(
            spark.range(3 - batch // 2).withColumn("value", F.lit(batch)), batch
        )
    assert sorted(table.latest().collect()) == [(0, 5), (1, 3), (2, 1)]
    assert table.read().count() == 4
