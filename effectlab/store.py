"""Written stage tables.

A job writes each stage it computes (current events, model table, split, effect tables,
results) as Parquet under a folder of the shared checkpoint directory and reads it back.
That cuts the lineage of iterative plans, lets executors be lost without recomputing
earlier stages, and lets a stopped job resume: a stage that was committed is read, not
rebuilt.

Each attempt writes into a fresh sub-folder; only after the data is written does the attempt
add a marker to the stage's commit folder. Readers take the first committed attempt, so a
half-written attempt is never read and nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from effectlab import __version__
from effectlab.session import checkpoint_root


def _code_digest() -> str:
    """Digest of the library's source, so stages written by other code are never reused."""
    from pathlib import Path
    h = hashlib.sha256(__version__.encode())
    root = Path(__file__).parent
    for f in sorted(root.rglob("*")):
        if f.suffix in (".py", ".sql") and f.is_file():
            h.update(str(f.relative_to(root)).encode())
            h.update(f.read_bytes())
    return h.hexdigest()[:16]


CODE_DIGEST = _code_digest()

_COMMIT_SCHEMA = "path string"

#: Session setting that starts a fresh set of stages when changed, for example to rebuild
#: everything on a schedule even though the inputs look unchanged.
RUN_TAG = "effectlab.run.tag"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds a path or URI, and the path in its terms."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class TableStore:
    """Stage tables under one root folder, written once and then reused."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_inputs(cls, spark: SparkSession, job: str, inputs: list[str], *params: object) -> TableStore:
        """A store whose folder is keyed by the job, its input files and its parameters.

        Changing an input file (its size or modification time), a parameter, the library
        code or the session's run tag gives a new folder, so stale stages are never reused.
        """
        tag = spark.conf.get(RUN_TAG, "") or ""
        key = "|".join([CODE_DIGEST, tag, job, *(_fingerprint(spark, p) for p in inputs), *map(repr, params)])
        digest = hashlib.sha256(key.encode()).hexdigest()[:20]
        return cls(spark, f"{checkpoint_root(spark)}/effectlab/{job}-{digest}")

    def child(self, name: str) -> TableStore:
        return TableStore(self.spark, f"{self.root}/{name}")

    def _commit_log(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def _fs(self, path: str):
        """Hadoop FileSystem and Path for `path`, or None without a JVM gateway."""
        try:
            jvm = self.spark.sparkContext._jvm
            conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        except Exception:
            return None
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def committed(self, name: str) -> str | None:
        """Path of the first committed attempt of a stage, or None."""
        fs = self._fs(self._commit_log(name))
        if fs is not None:
            fsys, log = fs
            if not fsys.exists(log):
                return None
            ids = sorted(st.getPath().getName() for st in fsys.listStatus(log))
            return f"{self.root}/{name}/{ids[0]}" if ids else None
        try:
            rows = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._commit_log(name)).collect()
        except AnalysisException:
            return None
        paths = sorted(r.path for r in rows if r.path)
        return paths[0] if paths else None

    def _commit(self, name: str, attempt: str) -> None:
        """Record a fully written attempt; a marker file per attempt, created atomically."""
        fs = self._fs(f"{self._commit_log(name)}/{attempt}")
        if fs is not None:
            fsys, marker = fs
            fsys.create(marker, False).close()
            return
        path = f"{self.root}/{name}/{attempt}"
        (self.spark.createDataFrame([(path,)], _COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self._commit_log(name)))

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read stage `name` if committed, else build, write and commit it, then read it."""
        path = self.committed(name)
        if path is not None:
            return self.spark.read.parquet(path)
        attempt = uuid.uuid4().hex
        df = build()
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/{attempt}")
        self._commit(name, attempt)
        path = self.committed(name) or f"{self.root}/{name}/{attempt}"
        return self.spark.read.schema(df.schema).parquet(path)


def _fingerprint(spark: SparkSession, path: str) -> str:
    """Path plus total size and latest modification time of the files under it."""
    fs, p = file_system(spark, path)
    status = fs.getFileStatus(p)
    if status.isDirectory():
        summary = fs.getContentSummary(p)
        files = fs.listStatus(p)
        mtime = max([f.getModificationTime() for f in files] + [status.getModificationTime()])
        return f"{path}:{summary.getLength()}:{summary.getFileCount()}:{mtime}"
    return f"{path}:{status.getLen()}:{status.getModificationTime()}"
