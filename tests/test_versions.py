"""Replaced tables survive a write that fails."""

import pytest
from pyspark.sql import functions as F

from concord.plans import inventory
from concord.sources.versions import former_outputs, read_version, replace_table, write_version


def test_failed_write_keeps_the_old_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_version(spark, path) is None
    write_version(spark.range(5), path)
    broken = read_version(spark, path).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stop"))).otherwise("x"))
    with pytest.raises(Exception, match="stop"):
        write_version(broken, path)
    assert read_version(spark, path).count() == 5
    write_version(read_version(spark, path).filter("id < 2"), path)
    assert read_version(spark, path).count() == 2


def test_folder_holds_only_what_was_written_last(spark, tmp_path):
    path = str(tmp_path / "export")
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "_notes").write_text("not ours")
    replace_table(spark.range(5), path)
    assert replace_table(spark.read.parquet(path).filter("id > 2"), path).count() == 2
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [3, 4]
    assert replace_table(spark.range(0), path).columns == spark.read.parquet(path).columns == ["id"]
    assert spark.read.parquet(path).count() == 0
    assert len(former_outputs(spark, path)) == 2 and (tmp_path / "export" / "_notes").exists()
    assert spark.read.parquet(former_outputs(spark, path)[0]).count() == 5
    spark.range(3).write.parquet(str(tmp_path / "other"))
    with pytest.raises(FileExistsError):
        replace_table(spark.range(5), str(tmp_path / "other"))
    assert spark.read.parquet(str(tmp_path / "other")).count() == 3


def test_export_is_replaced_on_a_rerun(spark, sf0001, odd, tmp_path):
    path = str(tmp_path / "export")
    inventory.discrepancy_export(spark, sf0001, path)
    found = inventory.discrepancy_export(spark, odd, path)
    held = spark.read.parquet(path)
    assert found.count() > 0 and held.exceptAll(found).isEmpty() and found.exceptAll(held).isEmpty()
