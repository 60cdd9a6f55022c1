"""Tests for scratch file location and cleanup."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from netweft.sources.scratch import materialize, scratch_scope, get_checkpoint_root


def make_fake_session(master: str, **options):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=options)


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_under_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    root = spark.conf.get("spark.checkpoint.dir")
    assert all(path.is_relative_to(root) for path in get_input_files(materialized_df))


def test_scratch_scope_removes_only_its_own_files(spark):
    outer_files = get_input_files(materialize(spark.range(5)))
    with scratch_scope(spark):
        inner_files = get_input_files(materialize(spark.range(5)))
    assert inner_files and not any(path.exists() for path in inner_files)
    assert all(path.exists() for path in outer_files)


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://cluster.example", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_fake_session(master))
    configured_session = make_fake_session(
        master, **{"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_root(configured_session) == "hdfs:///shared"


def test_local_mode_defaults_to_local_checkpoint_dir():
    assert get_checkpoint_root(make_fake_session("local[8]")).startswith("file:")
