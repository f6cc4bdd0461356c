from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyhouse.session import materialize, get_shared_folder, run_concurrently
from tests.comparing import plan


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_folder_is_read_from_session_config():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    assert get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://somewhere", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session(master, None))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(get_shared_folder(make_mock_session("local[8]", None))).parent == tmp_path
    )


def test_materialize_writes_to_shared_folder_and_corrects_size_estimate(
    spark, settings
):
    exploded_df = spark.range(1).selectExpr("explode(sequence(1L, 100000L)) AS id")
    materialized_df = materialize(exploded_df)
    assert all(
        get_shared_folder(spark) in file for file in materialized_df.inputFiles()
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "Broadcast" in plan(spark.range(10**9).join(exploded_df, "id"))
        assert "Broadcast" not in plan(spark.range(10**9).join(materialized_df, "id"))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
