from __future__ import annotations
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from reelreport.session import run_concurrently
from reelreport.sources.scratch import materialize, get_shared_folder, temporary_scratch


def read_sorted_ids(snapshot, **partitions):
    return sorted(row.id for row in snapshot.read("numbers", **partitions).collect())


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_temporary_scratch_cleans_up_only_its_own_files(spark):
    persistent_df = materialize(spark.range(1), "lasting")
    with temporary_scratch(spark):
        (temp_df,) = run_concurrently(
            spark, partial(materialize, spark.range(1), "passing")
        )
        temp_file = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert temp_file.exists()
    assert not temp_file.exists()
    assert persistent_df.count() == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_missing_checkpoint_dir_raises_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
