from pathlib import Path
from unittest.mock import Mock

import pytest

from meterloom.session import (
    OUTPUT_ROOT_CONF,
    materialize,
    resolve_output_dir,
    setting,
    get_shared_dir,
)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert Path(resolve_output_dir(spark, None)).parent == Path(checkpoint_dir)


def test_output_dir_uses_configured_output_root(spark, out):
    with setting(spark, OUTPUT_ROOT_CONF, out):
        assert Path(resolve_output_dir(spark, None)).parent == Path(out)
    assert spark.conf.get(OUTPUT_ROOT_CONF, None) is None


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
