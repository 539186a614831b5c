"""Check that scratch storage uses the cluster's shared directory."""

from types import SimpleNamespace

import pytest

from faregate import scratch
from faregate.session import session_settings
from faregate.sources.jdbc import session_database


def test_checkpoints_use_directory_from_session_config(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}):
            scratch.checkpoint(spark.range(3))
            assert str(tmp_path) in scratch.scratch_folder(spark, "any")
    assert list(tmp_path.rglob("part-*"))
    assert str(tmp_path) not in scratch.scratch_folder(spark, "any")


@pytest.mark.parametrize("needs_sharing", [scratch.scratch_root, session_database])
def test_cluster_does_not_fall_back_to_local_storage(needs_sharing):
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="Set spark"):
        needs_sharing(SimpleNamespace(conf={}, sparkContext=cluster_context))
