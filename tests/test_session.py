from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameReader

from cadinho.session import (
    CHECKPOINT_SETTING,
    run_concurrently,
    require_shared_storage,
    session_settings,
    get_shared_folder,
    staging_folder,
)


def make_session_without_shared_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_folder(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_session_without_shared_dir(master))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    session = make_session_without_shared_dir("local[2]")
    folder = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder.path)


def test_cluster_accepts_shared_storage_and_leaves_contents_unchanged(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cadinho.session.is_local", lambda _: False)
    (tmp_path / "table").mkdir()
    require_shared_storage(spark, str(tmp_path), tmp_path.as_uri(), None)
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]


@pytest.mark.parametrize("seen_by_executors", ["empty", "absent"])
def test_cluster_rejects_node_local_storage(
    spark, tmp_path, monkeypatch, seen_by_executors
):
    (tmp_path / "empty").mkdir()
    warehouse_path = str(tmp_path / "warehouse")
    original_read_text = DataFrameReader.text

    def simulate_executor_read(reader, path):
        return original_read_text(
            reader,
            (
                str(tmp_path / seen_by_executors)
                if path.startswith(warehouse_path)
                else path
            ),
        )

    monkeypatch.setattr(DataFrameReader, "text", simulate_executor_read)
    require_shared_storage(spark, warehouse_path)
    monkeypatch.setattr("cadinho.session.is_local", lambda _: False)
    with pytest.raises(OSError, match="warehouse; name a folder that they all share"):
        require_shared_storage(spark, warehouse_path)


def test_staging_folder_is_created_in_shared_folder_and_removed_on_failure(spark):
    with pytest.raises(KeyError), staging_folder(spark, "test") as folder:
        folder.write_text("note", "text")
        raise KeyError
    assert Path(folder.path).parent == Path(get_shared_folder(spark).path)
    assert not folder.exists()
    assert get_shared_folder(spark).exists()


def test_settings_are_restored(spark):
    with session_settings(
        spark, {"spark.sql.caseSensitive": "true", "spark.sql.shuffle.partitions": "3"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_concurrent_jobs_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "funds")
    try:
        results = run_concurrently(
            spark, lambda item: (item, sc.getLocalProperty("team")), "ab"
        )
        assert results == [("a", "funds"), ("b", "funds")]
    finally:
        sc.setLocalProperty("team", None)
