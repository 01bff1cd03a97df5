"""Short codes for vectors: each is cut into parts, and each part named by its nearest codebook entry.

The codebooks are learnt with ball k-means. All parts that an entry stands for lie in a ball around
it. After the entries have moved, a part can only change to an entry that is at most twice as far
from its old entry as the part itself. So a part nearer to its entry than half the way to any
other stays without a search (the ball's stable core), a ball's radius limits the neighbours it
can lose parts to, and each part's own distance (its ring) limits them further.

Vectors are scaled to whole numbers first. All distances and means are therefore exact, and the
result doesn't depend on how rows are spread. Tasks work on blocks of vectors and hand back sums by
entry; Spark adds those up, and only the codebooks reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from effectlab.llm.common import ship_library, written


def is_finite_vector(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer matrices."""
    most = max(int(np.abs(x).max(initial=0)) for x in (a, b))
    if a.shape[1] * (2 * most) ** 2 < 1 << 53:  # every intermediate result is a whole number that a double holds
        x, y = a.astype(float), b.astype(float)
        return ((x * x).sum(1)[:, None] - 2 * (x @ y.T) + (y * y).sum(1)).astype(np.int64)
    return np.stack([((a - row) ** 2).sum(1) for row in b], axis=1)


class Codebook:
    """The entries of one part, with the distances between them."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.between = _squares(entries, entries)
        others = self.between + np.where(np.eye(len(entries), dtype=bool), np.iinfo(np.int64).max // 2, 0)
        self.core = others.min(1)

    def nearest(self, parts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and its squared distance, starting from any earlier codes.

        Of equally near entries, the first wins.
        """
        codes, away = codes.copy(), ((parts - self.entries[codes]) ** 2).sum(1)
        loose = np.flatnonzero(4 * away >= self.core[codes])
        loose = loose[np.argsort(codes[loose], kind="stable")]
        balls, starts = np.unique(codes[loose], return_index=True)
        for ball, members in zip(balls, np.split(loose, starts[1:])):
            reach = 4 * away[members]
            neighbours = np.flatnonzero(self.between[ball] <= reach.max())
            far = self.between[ball][neighbours] > reach[:, None]
            distances = np.where(far, np.iinfo(np.int64).max, _squares(parts[members], self.entries[neighbours]))
            best = distances.argmin(1)
            codes[members], away[members] = neighbours[best], distances[np.arange(len(members)), best]
        return codes, away


def _sums(parts: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """For each entry, how many parts it has and their sum."""
    out = np.zeros((entries, 1 + parts.shape[1]), np.int64)
    order = np.argsort(codes, kind="stable")
    used, starts = np.unique(codes[order], return_index=True)
    if len(used):
        out[used] = np.add.reduceat(np.column_stack([np.ones(len(parts), np.int64), parts])[order], starts)
    return out


def encode_vectors(vectors: DataFrame, *, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                   id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """`vectors` with a code and its error in place of the vectors, and the codebooks.

    Each component becomes floor(scale x component). The codebooks start as the parts of the
    `entries` vectors with the smallest ids (up to 256) and are refitted `rounds` times, means being rounded
    down; an entry without parts stays as it is. `code` has two hex digits for each part, `error` is the
    sum of its parts' squared distances. The codebooks are an array (part, entry, component).

    Vectors that are null or hold null or non-finite components are left out. Shorter vectors
    count as if zeros followed, up to the longest length, made a multiple of `parts`. Whole numbers
    too large for their squared distances to fit in 64 bits are set to the largest that fit. Repeated
    rows and ids count each; of equal ids, the smaller vector comes first. An empty table gives an
    empty one. Other columns are kept, whatever their names, but for code and error, which are replaced.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    spark = vectors.sparkSession
    ship_library(spark)
    columns = [c for c in vectors.columns if c != vector_col and c.lower() not in ("code", "error")]
    rows = vectors.filter(is_finite_vector(vectors[vector_col])).select(
        F.struct(*[vectors[c] for c in columns]).alias("row"), vectors[id_col].alias("id"), vectors[vector_col].alias("vector"))
    width = -(-max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1) // parts)
    most = isqrt((1 << 60) // width) // 2

    def whole(some: list) -> np.ndarray:
        """Vectors as whole numbers: (vector, part, component)."""
        lengths = np.array([len(v) for v in some], int)
        out = np.zeros((len(some), parts * width))
        out[np.arange(parts * width) < lengths[:, None]] = np.concatenate([np.zeros(0), *some])
        return np.clip(np.floor(out * scale), -most, most).astype(np.int64).reshape(-1, parts, width)

    first = rows.orderBy("id", "vector").limit(entries).select("vector").collect()
    books = whole([r.vector for r in first]).transpose(1, 0, 2)
    row_type = rows.schema["row"].dataType

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            vectors = batch.column("vector")
            values = whole([v.values.to_numpy(zero_copy_only=False) for v in vectors])
            yield batch.column("row"), values, np.zeros(values.shape[:2], np.int64)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for i in range(batch.num_rows):
                values = np.frombuffer(batch.column("values")[i].as_buffer(), f"<i{batch.column('bytes')[i].as_py()}")
                codes = np.frombuffer(batch.column("codes")[i].as_buffer(), np.uint8)
                yield (batch.column("rows")[i].values, values.astype(np.int64).reshape(-1, parts, width),
                       codes.astype(np.int64).reshape(-1, parts))

    def assigned(blocks: Iterator[tuple], books: np.ndarray) -> Iterator[tuple]:
        fitted = [Codebook(b) for b in books]
        for row, values, codes in blocks:
            if len(values):
                found = [book.nearest(values[:, p], codes[:, p]) for p, book in enumerate(fitted)]
                yield row, values, np.column_stack([c for c, _ in found]), sum(away for _, away in found)

    def refit(read, books: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row, values, codes, _ in assigned(read(batches), books):
                size = next(s for s in (2, 4, 8) if np.abs(values).max() < 1 << 8 * s - 1)
                sums = np.stack([_sums(values[:, p], codes[:, p], len(books[p])) for p in range(parts)])
                yield pa.record_batch([
                    pa.ListArray.from_arrays(pa.array([0, len(row)], pa.int32()), row), pa.array([size], pa.int32()),
                    pa.array([values.astype(f"<i{size}").tobytes()]), pa.array([codes.astype(np.uint8).tobytes()]),
                    pa.array([sums.ravel()], pa.list_(pa.int64()))], names=["rows", "bytes", "values", "codes", "sums"])
        return run

    schema = (StructType().add("rows", ArrayType(row_type)).add("bytes", "integer").add("values", "binary")
              .add("codes", "binary").add("sums", ArrayType(LongType())))
    blocks, read = rows.select("row", "vector"), packed
    for _ in range(rounds if len(first) else 0):
        blocks = written(blocks.mapInArrow(refit(read, books), schema), "vector-blocks")
        totals = blocks.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
        sums = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)
        for r in totals.filter("value <> 0").collect():
            sums[r["at"]] = r["value"]
        sums = sums.reshape(parts, -1, 1 + width)
        counts = sums[..., :1]
        books = np.where(counts > 0, sums[..., 1:] // np.maximum(counts, 1), books)
        read = unpacked

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, codes, error in assigned(read(batches), books):
            text = codes.astype(np.uint8).tobytes().hex()
            yield pa.record_batch([row, pa.array([text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)]), pa.array(error)],
                                  names=["row", "code", "error"])

    columns_read = ["rows", "bytes", "values", "codes"] if read is unpacked else ["row", "vector"]
    found = blocks.select(columns_read).mapInArrow(
        encode, StructType().add("row", row_type).add("code", "string").add("error", "long"))
    return found.select(*[F.col("row")[c].alias(c) for c in columns], "code", "error"), books
