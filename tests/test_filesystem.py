"""Tests that writing a table overwrites an existing table but never unrelated files."""

import pytest

from matchrank.sources.tables import store


@pytest.mark.parametrize("partition_by", [(), ("season",)])
def test_store_overwrites_existing_table(spark, tmp_path, partition_by):
    store(spark.range(5).selectExpr("id", "id % 2 AS season"), tmp_path, partition_by)
    assert (
        store(
            spark.range(2).selectExpr("id", "7L AS season"), tmp_path, partition_by
        ).count()
        == 2
    )


def test_store_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    store(spark.range(5), tmp_path)
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            store(spark.range(2), path)
    assert (tmp_path / "notes.txt").read_text() == "keep me"
