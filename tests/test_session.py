"""Where jobs keep their working data: the shared checkpoint folder, never local scratch on a cluster."""

from __future__ import annotations

import pytest

from deskload.session import run_dir, work_dir


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self._dir = checkpoint

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = f"{path}/ctx"


class _Conf:
    def __init__(self, values):
        self._values = values

    def get(self, key, default=None):
        return self._values.get(key, default)


class _Session:
    """A stand-in with just the parts of a session that the work folder reads."""

    def __init__(self, master, checkpoint=None, conf=None):
        self.sparkContext = _Context(master, checkpoint)
        self.conf = _Conf(conf or {})


def test_existing_checkpoint_folder_is_used():
    assert work_dir(_Session("yarn", "hdfs://nn/ck/app")) == "hdfs://nn/ck/app"


def test_configured_checkpoint_folder_is_set_when_missing():
    session = _Session("yarn", conf={"spark.checkpoint.dir": "s3://bucket/ck"})
    assert work_dir(session) == "s3://bucket/ck/ctx"


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_dir(_Session("yarn"))


def test_local_mode_gets_a_fresh_folder():
    session = _Session("local[4]")
    assert work_dir(session).endswith("/ctx")
    a, b = run_dir(session, "job"), run_dir(session, "job")
    assert a != b and a.startswith(work_dir(session))


def test_publish_runs_share_the_total_table_and_keep_its_rows(spark, sf001, scratch):
    from deskload.plans import jobs

    added = [
        jobs.publish_status_scores(spark, sf001, scratch).select("assignee_id").distinct().count(),
        jobs.publish_channel_scores(spark, sf001, scratch).select("assignee_id").distinct().count(),
    ]
    assert spark.read.parquet(f"{scratch}/score_result_total").count() == sum(added)


def test_lasting_folder_is_the_configured_one():
    from types import SimpleNamespace

    from deskload.session import lasting_dir

    conf = SimpleNamespace(get=lambda key, default: {"spark.checkpoint.dir": "hdfs:///shared"}[key])
    assert lasting_dir(SimpleNamespace(conf=conf)) == "hdfs:///shared"


def test_jobs_that_write_accept_an_empty_table(spark, sf001, scratch):
    from deskload.plans import jobs

    for name in ("tickets", "ticket_snapshot", "score_settings"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        (table.limit(0) if name != "score_settings" else table).write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.snapshot_validate(spark, scratch).count() == 0
    assert jobs.publish_settings_runs(spark, scratch).count() == 0
