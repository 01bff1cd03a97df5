"""Stages are committed once and reused; a stopped refresh resumes with the same result."""

import uuid

from effectlab.plans import queries as Q
from effectlab.plans.study import FatalityStudy
from effectlab.store import RUN_TAG, TableStore
from tests.frames import assert_same_rows


def test_uncommitted_attempt_is_ignored(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    # A half-written attempt: data without a commit marker.
    spark.range(3).write.parquet(f"{tmp_path}/numbers/{uuid.uuid4().hex}")
    assert store.committed("numbers") is None
    built = []

    def build():
        built.append(1)
        return spark.range(5)
    assert store.table("numbers", build).count() == 5
    assert store.table("numbers", build).count() == 5
    assert built == [1]


def test_refresh_resumes_after_stop(spark, odd_dir):
    spark.conf.set(RUN_TAG, uuid.uuid4().hex)
    try:
        stopped = FatalityStudy(spark, odd_dir, with_changes=True)
        stopped.split_rows()          # the run stops after writing the split
        split_path = stopped.store.committed("split_rows")
        resumed = Q.refresh_model_comparison(spark, odd_dir).toPandas()
        assert FatalityStudy(spark, odd_dir, with_changes=True).store.committed("split_rows") == split_path
        spark.conf.set(RUN_TAG, uuid.uuid4().hex)
        fresh = Q.refresh_model_comparison(spark, odd_dir).toPandas()
        assert_same_rows(resumed, fresh)
    finally:
        spark.conf.unset(RUN_TAG)
