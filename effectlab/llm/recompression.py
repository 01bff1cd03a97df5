"""Passages that repeat anywhere in a corpus, found by recompression.

A text is a row of words. Rounds replace runs of an equal word, then neighbouring pairs, by new
symbols. A symbol's name is a hash of what it stands for, and whether two neighbours form a pair
depends on nothing but their names, so equal passages get equal symbols everywhere, except near
their ends, where outside neighbours can interfere. For every window of words, the symbols that no
outside neighbour can change are followed through the rounds, and one of those left is the
window's mark: equal windows have equal marks, wherever they lie.

Spark brings equal marks together. Only texts with a shared mark are looked at again: their
marked windows are compared in full, and each stays at its earliest place only. A whole text is
a symbol too, so that copies are found by one comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from effectlab.llm.common import ship_library, slices, written

#: Rounds of pairs before a window's mark is chosen. More rounds give longer but more numerous marks.
ROUNDS = 4
WORD = r"[^\x20\x09-\x0D]+"
_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers, one to one."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.cumprod(out, dtype=_U)


def hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for every start and end, by sums of a polynomial modulo 2^64."""
    sums = np.zeros(len(values) + 1, _U)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(values) + 1)[starts])


def word_names(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit name for every word of the texts, and where each text's words end among them."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    return hashes(data.astype(_U) + _U(1), starts, ends), np.searchsorted(starts, text_ends)


def window_marks(names: np.ndarray, text_ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window's first word, its mark, and the word at which the marked symbol starts."""
    n = len(names)
    opens = np.zeros(n + 1, bool)
    opens[0] = opens[text_ends] = True
    text = np.cumsum(opens[:n])
    first = np.flatnonzero(text[:max(n - window + 1, 0)] == text[window - 1:])
    # A window of one or two runs has nothing inside that is safe; its end words mark it.
    marks, places = _mix(names[first] + _U(3) * names[first + window - 1]), first.copy()

    # Runs of a word. The first and the last run of a window may go on outside, so neither is safe.
    head = np.ones(n, bool)
    head[1:] = (names[1:] != names[:-1]) | opens[1:n]
    starts, run = np.flatnonzero(head), np.cumsum(head) - 1
    lengths = np.diff(np.append(starts, n)).astype(_U)
    symbols, text = np.where(lengths > 1, _mix(names[starts] + lengths), names[starts]), text[starts]
    left, right = run[first] + 1, run[first + window - 1]
    windows = np.flatnonzero(left < right)
    left, right = left[windows], right[windows]

    for salt in range(ROUNDS):
        if not len(windows):
            break
        # A symbol whose scrambled name has its top bit pairs with a left neighbour that has not.
        joins_left = _mix(symbols + _U(salt)) >> _U(63) == 1
        new_left, new_right = left + joins_left[left], right - ~joins_left[right - 1]
        ended = new_left >= new_right
        marks[windows[ended]], places[windows[ended]] = symbols[left[ended]], starts[left[ended]]
        joined = np.zeros(len(symbols), bool)
        joined[1:] = ~joins_left[:-1] & joins_left[1:] & (text[1:] == text[:-1])
        heads, number = np.flatnonzero(~joined), np.cumsum(~joined) - 1
        pairs = np.append(joined[1:], False)[heads]
        merged = symbols[heads]
        merged[pairs] = _pair_names(symbols, heads[pairs])
        windows, left, right = windows[~ended], number[new_left[~ended]], number[new_right[~ended] - 1] + 1
        symbols, starts, text = merged, starts[heads], text[heads]

    # Of the neighbouring pairs left in a window, the one with the smallest name marks it.
    pairs = _pair_names(symbols, np.arange(max(len(symbols) - 1, 0)))
    single = right - left == 1
    marks[windows[single]], places[windows[single]] = symbols[left[single]], starts[left[single]]
    windows, left, right = windows[~single], left[~single], right[~single]
    marks[windows], places[windows] = pairs[left], starts[left]
    at = left + 1
    while len(windows):
        inside = at < right - 1
        windows, at, right = windows[inside], at[inside], right[inside]
        smaller = pairs[at] < marks[windows]
        marks[windows[smaller]], places[windows[smaller]] = pairs[at[smaller]], starts[at[smaller]]
        at = at + 1
    return first, marks, places


def _pair_names(symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
    return _mix(symbols[at] * _U(3) + _mix(symbols[at + 1]))


def _column(batch: pa.RecordBatch, name: str) -> list:
    return batch.column(name).to_pylist()


def _text_slices(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """Slices of the batch's texts as bytes, each with the row that it starts at."""
    start = 0
    for texts in slices(["" if t is None else t for t in _column(batch, "text")]):
        if texts:
            yield start, [t.encode() for t in texts]
        start += len(texts)


def _shared_marks(docs: DataFrame, window: int) -> DataFrame:
    """(id, marks, copied) of the texts that share a mark with another place, or are copies."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _text_slices(batch):
                names, text_ends = word_names(texts)
                first, marks, places = window_marks(names, text_ends, window)
                change = np.ones(len(first), bool)
                change[1:] = (marks[1:] != marks[:-1]) | (places[1:] != places[:-1])
                owner = np.searchsorted(text_ends, first[change], side="right")
                mark = np.append(marks[change], np.array([xxhash.xxh3_64_intdigest(t) for t in texts], _U))
                whole = np.append(np.zeros(len(owner), _U), np.array([xxhash.xxh3_64_intdigest(t, 1) | 1 for t in texts], _U))
                owner = np.append(owner, np.arange(len(texts)))
                order = np.lexsort((owner, whole, mark))
                mark, whole, owner = mark[order], whole[order], owner[order]
                # Two places in a text say as much as many do.
                more = np.zeros(len(mark), bool)
                more[2:] = (mark[2:] == mark[:-2]) & (whole[2:] == whole[:-2]) & (owner[2:] == owner[:-2])
                mark, whole, owner = mark[~more], whole[~more], owner[~more]
                new = np.ones(len(mark), bool)
                new[1:] = (mark[1:] != mark[:-1]) | (whole[1:] != whole[:-1])
                heads = np.flatnonzero(new)
                ids = pa.ListArray.from_arrays(pa.array(np.append(heads, len(mark)), pa.int32()),
                                               batch.column("id").take(pa.array(owner + start)))
                yield pa.record_batch([pa.array(mark[heads].view(np.int64)), pa.array(whole[heads].view(np.int64)), ids],
                                      names=["mark", "whole", "ids"])

    kind = docs.schema["id"].dataType.simpleString()
    # A frequent mark has one row for each slice of texts, not for each text.
    alike = Window.partitionBy("mark", "whole")
    shared = (docs.select("id", "text").mapInArrow(rows, f"mark bigint, whole bigint, ids array<{kind}>")
              .select("*", F.sum(F.size("ids")).over(alike).alias("n"), F.min(F.array_min("ids")).over(alike).alias("earliest"))
              .filter("n > 1").select("mark", "whole", "earliest", F.explode("ids").alias("id")))
    return shared.groupBy("id").agg(F.collect_set(F.when(F.col("whole") == 0, F.col("mark"))).alias("marks"),
                                    F.coalesce(F.max((F.col("whole") != 0) & (F.col("id") > F.col("earliest"))),
                                               F.lit(False)).alias("copied"))


def _marked_windows(texts: list[bytes], shared: list[list[int]], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every text, the windows with a shared mark: first word in the text, hash, and a second, shorter hash."""
    names, text_ends = word_names(texts)
    first, marks, _ = window_marks(names, text_ends, window)
    found = hashes(names, first, first + window)
    begin = 0
    for end, own in zip(text_ends, shared):
        a, b = np.searchsorted(first, [begin, end])
        hit = np.flatnonzero(np.isin(marks[a:b], np.array(own, np.int64).view(_U))) + a
        yield first[hit] - begin, found[hit].view(np.int64), (marks[hit] >> _U(33)).astype(np.int64)
        begin = end


def _first_places(texts: DataFrame, window: int) -> DataFrame:
    """(id, stays): for every text, its marked windows that start nowhere earlier, as start << 31 | short hash."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = _column(batch, "marks")
            for start, some in _text_slices(batch):
                found = []
                for number, (at, whole, short) in enumerate(_marked_windows(some, shared[start:start + len(some)], window), start):
                    _, earliest = np.unique(whole, return_index=True)
                    found.append((whole[earliest], short[earliest], at[earliest], np.full(len(earliest), number)))
                whole, short, at, number = (np.concatenate(x) for x in zip(*found))
                yield pa.record_batch([pa.array(whole), pa.array(short.astype(np.int32)), batch.column("id").take(pa.array(number)),
                                       pa.array(at.astype(np.int32))], names=["hash", "short", "id", "start"])

    kind = texts.schema["id"].dataType.simpleString()
    places = texts.select("id", "text", "marks").mapInArrow(rows, f"hash bigint, short int, id {kind}, start int")
    return (places.groupBy("hash", "short").agg(F.min(F.struct("id", "start")).alias("place"))
            .groupBy("place.id").agg(F.collect_list(
                F.shiftleft(F.col("place.start").cast("bigint"), 31).bitwiseOR(F.col("short").cast("bigint"))).alias("stays")))


def drop_repeated_passages(docs: DataFrame, *, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with every repeated passage taken out of the texts, plus n_words and n_removed.

    Words are separated by ASCII white space. A word goes if a window of `window` words over it
    also starts earlier: in a text with a smaller id, or further ahead in the same text. The rest of
    the words are joined by single spaces.

    A null text counts as empty, texts of fewer words than a window stay whole, and an empty table
    gives an empty one. Texts of any length are compared in full; a text's words must fit in
    the memory of a task. Null ids come before all others. Rows that share an id are taken as one
    document delivered more than once: equal ones get equal results. Other columns are kept,
    whatever their names, but for those called n_words and n_removed, which are replaced.
    """
    ship_library(docs.sparkSession)
    added = {"n_words", "n_removed"}
    columns = [c for c in docs.columns if c.lower() not in added]
    rows = docs.select(F.struct(*[docs[c] for c in columns if c != text_col]).alias("row"),
                       docs[id_col].alias("id"), docs[text_col].alias("text"))
    shared = _shared_marks(rows, window).withColumnRenamed("id", "shared_id")
    copied = F.coalesce(F.col("copied") & (F.regexp_count("text", F.lit(WORD)) >= window), F.lit(False))
    texts = written(rows.join(shared, rows["id"].eqNullSafe(shared["shared_id"]), "left").select(
        "row", "id", "text", copied.alias("copied"), F.when(~copied & (F.size("marks") > 0), F.col("marks")).alias("marks")), "texts")

    marked, others = texts.filter("marks is not null"), texts.filter("marks is null")
    stays = _first_places(marked, window).withColumnRenamed("id", "stays_id")
    marked = marked.join(stays, marked["id"].eqNullSafe(stays["stays_id"]), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies, shared, stays = (_column(batch, c) for c in ("copied", "marks", "stays"))
            for start, some in _text_slices(batch):
                n_words, n_removed, kept = [], [], []
                part = slice(start, start + len(some))
                found = _marked_windows(some, shared[part], window) if any(m is not None for m in shared[part]) else None
                for text, copy, own in zip(some, copies[part], stays[part]):
                    words = text.split()
                    gone = np.full(len(words), copy)
                    if found is not None:
                        at, _, short = next(found)
                        again = at[~np.isin(at << 31 | short, np.array(own or [], np.int64))]
                        cover = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + window, minlength=len(words) + 1)
                        gone = np.cumsum(cover)[:len(words)] > 0
                    n_words.append(len(words))
                    n_removed.append(int(gone.sum()))
                    kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g]) if n_removed[-1] else b" ".join(words))
                yield pa.record_batch([batch.column("row").slice(start, len(some)), pa.array(n_words, pa.int64()),
                                       pa.array(n_removed, pa.int64()), pa.array([k.decode() for k in kept], pa.string())],
                                      names=["row", "n_words", "n_removed", "kept"])

    schema = (StructType().add("row", texts.schema["row"].dataType).add("n_words", "long").add("n_removed", "long")
              .add("kept", "string"))
    columns_of = ["row", "text", "copied", "marks", "stays"]
    none = F.lit(None).cast("array<bigint>").alias("stays")
    done = marked.select(columns_of).mapInArrow(cut, schema).unionByName(
        others.select("row", "text", "copied", "marks", none).mapInArrow(cut, schema))
    return done.select(*[F.col("kept").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in columns],
                       "n_words", "n_removed")
