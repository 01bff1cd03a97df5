"""Helpers the corpus operators share: written intermediates, bounded samples, text columns."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import effectlab
from effectlab.session import checkpoint_root

_SHIPPED: dict[str, str] = {}


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that they need not have it."""
    context = spark.sparkContext
    if _SHIPPED.get("application") == context.applicationId:
        return
    root = Path(effectlab.__file__).parent
    archive = f"{tempfile.mkdtemp(prefix='effectlab-code-')}/effectlab-code.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for file in sorted(root.rglob("*.py")):
            z.write(file, file.relative_to(root.parent))
    context.addPyFile(archive)
    _SHIPPED["application"] = context.applicationId


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from the shared files, whichever executors have been lost since,
    and a plan used twice is not computed twice.
    """
    path = f"{checkpoint_root(df.sparkSession)}/effectlab-llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About `max_rows` rows of `df` chosen by a hash of `key`, or all if there are fewer.

    Which rows are chosen depends on their keys alone, not on partitioning. Meant for fitting
    models; the rows of the sample may be collected.
    """
    n = df.count()
    if n <= max_rows:
        return df
    share = int(max_rows / n * 2**32)
    return df.filter(F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(2**32)) < share)


#: Characters of text that a function gets at once, unless a single text is longer.
SLICE_CHARS = 4_000_000


def slices(texts: list[str], most: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of up to `most` characters unless one text is longer; at least one list."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > most:
            yield texts[start:i]
            start, size = i, 0
        size += len(t)
    yield texts[start:]


def per_text(text: Column, schema: str, start: Callable[[], Callable[[list[str]], pd.DataFrame]]) -> Column:
    """A struct column computed from whole texts in Arrow batches.

    `start` runs once per task and returns the function applied to each list of texts, which is
    kept short where texts are long; a null text is passed as the empty text. The column is marked non-deterministic so that Spark
    computes it once even where several of its fields are used.
    """
    ship_library(SparkSession.getActiveSession())

    @F.pandas_udf(schema)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        apply = start()
        for batch in batches:
            for texts in slices(["" if t is None else t for t in batch]):
                yield apply(texts)

    return run.asNondeterministic()(text)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with as many underscores behind it as make it differ from every column of `df`."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column, fields: list[str]) -> DataFrame:
    """`df` plus the named fields of a struct column; columns of the same names are replaced."""
    kept = [c for c in df.columns if c.lower() not in {f.lower() for f in fields}]
    name = free_name(df, "fields")
    return (df.select(*[df[c] for c in kept], struct.alias(name))
            .select(*[F.col(f"`{c}`") for c in kept], *[F.col(name)[f].alias(f) for f in fields]))
