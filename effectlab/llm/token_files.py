"""Token ids of a corpus in compact files: fixed-width bit packing with random access.

Every id takes as many bits as the vocabulary needs. Files hold blocks of whole documents in
ascending order of their ids; a block has its documents' offsets, so any document, and any
token of it, is found by arithmetic and unpacked by itself. The files are Parquet, one row a
block, so that Spark commits them as a whole and reads them from any store:

    shard int            number of the sorted partition, ascending
    first_token bigint   ids of the shard before this block
    doc_ids array        the documents of the block, in order
    offsets array        where each document starts in the block, and the block's end
    width int            bits an id takes
    packed binary        the ids, each from its lowest bit on, without gaps
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

from effectlab.llm.common import ship_library, slices
from effectlab.llm.recompression import hashes

#: Ids after which a block is closed; a longer document is a block by itself.
BLOCK_TOKENS = 1 << 16
#: Characters of text that are encoded at once, unless a single text is longer.
ENCODED_CHARS = 1_500_000
#: Distinct strings that a worker process remembers with their ids.
KNOWN_PARTS = 3_000_000
#: Widths that need no packing, as integers of that size are the same bytes.
_WHOLE_BYTES = {8: "u1", 16: "<u2", 32: "<u4"}
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)").search
_DIVIDER = b"\0"
_SPACE = "\u0120"  # stands for a space in byte-level vocabularies
#: Kinds of ASCII characters: 1 letters, 2 digits, 3 signs, 4 white space. All others are 0.
_KIND = np.zeros(256, np.uint8)
_KIND[ord("!"):0x7F] = 3
_KIND[[*b"0123456789"]] = 2
_KIND[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = 1
_KIND[[*b" \t\n\v\f\r"]] = 4


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids as a little-endian stream of `width` bits each."""
    if width in _WHOLE_BYTES:
        return ids.astype(_WHOLE_BYTES[width]).tobytes()
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little", count=width)
    return np.packbits(bits.ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """The ids from `start` to before `stop`, read from the bytes that hold them only."""
    if width in _WHOLE_BYTES:
        kind = np.dtype(_WHOLE_BYTES[width])
        return np.frombuffer(packed, kind, stop - start, start * kind.itemsize).astype("<u4")
    first, skip = divmod(start * width, 8)
    data = np.frombuffer(packed, np.uint8)[first:(stop * width + 7) // 8]
    bits = np.unpackbits(data, bitorder="little")[skip:skip + (stop - start) * width]
    words = np.zeros((stop - start, 32), np.uint8)
    words[:, :width] = bits.reshape(-1, width)
    return np.packbits(words, axis=1, bitorder="little").view("<u4").ravel()


class KnownParts:
    """Ids of strings, found by a 64-bit hash of the string. When it is full, the less frequent half is forgotten.

    All is held in arrays in order of the hashes, which take a fraction of the memory of Python strings.
    """

    def __init__(self, most: int):
        self.most = most
        self.names, self.uses = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def find(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where different hashes are, and whether they are there at all."""
        at = np.searchsorted(self.names, names)
        known = at < len(self.names)
        known[known] = self.names[at[known]] == names[known]
        return at, known

    def add(self, names: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Add new hashes, the ids of their strings one after the other, and how many each has."""
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        order = np.argsort(np.append(self.names, names), kind="stable")
        for field, new in (("names", names), ("uses", np.zeros(len(names), np.int64)), ("starts", starts), ("sizes", sizes)):
            setattr(self, field, np.append(getattr(self, field), new)[order])
        self.ids = np.append(self.ids, ids)

    def shrink(self) -> None:
        if len(self.names) > self.most:
            keep = np.sort(np.argsort(-self.uses, kind="stable")[:self.most // 2])
            self.ids = self.ids[_ranges(self.starts[keep], self.sizes[keep])]
            self.names, self.uses, self.sizes = self.names[keep], self.uses[keep] // 2, self.sizes[keep]
            self.starts = np.cumsum(self.sizes) - self.sizes


def _piece_ends(letters: np.ndarray) -> np.ndarray:
    """Whether a byte-level vocabulary surely begins a new piece at each byte but the first.

    It does after a letter or digit, when another kind of character follows, and at white space after a sign.
    """
    before, here = _KIND[letters[:-1]], _KIND[letters[1:]]
    return ((before == 1) | (before == 2)) & (here != before) & (here > 0) | (before == 3) & (here == 4)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... up to its size, for each start."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class TextEncoder:
    """Encodes texts with a tokenizers file, remembering the ids of words and signs.

    A byte-level vocabulary without a normaliser begins a new piece at every space, except
    inside longer white space, and where words and numbers end. The parts between these places
    can therefore be encoded by themselves. Texts that hold an added token or a zero character
    are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_part = isinstance(self.tokenizer.pre_tokenizer, ByteLevel) and self.tokenizer.normalizer is None
        if self.by_part:  # many parts are encoded at once, with dividers that leave no ids
            self.divided = Tokenizer.from_str(self.tokenizer.to_str())
            self.divided.pre_tokenizer = Sequence([Split(_DIVIDER.decode(), "removed"), self.tokenizer.pre_tokenizer])
            tokens = self.tokenizer.get_vocab()  # every character of a token stands for a byte
            self.bytes_of = np.zeros(max(tokens.values()) + 1, np.int64)
            self.bytes_of[list(tokens.values())] = [len(t) for t in tokens]
        self.not_in_parts = [_DIVIDER.decode(), *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self.known = KnownParts(KNOWN_PARTS)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same of words of ASCII letters, with or without a space before them."""
        tokenize = self.tokenizer.model.tokenize
        found = [[t.id for t in tokenize(w)] for w in b"\0".join(words).decode().replace(" ", _SPACE).split("\0")]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _encode_parts(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts, one part after the other, and how many each has."""
        ids = np.array(self.divided.encode_batch_fast([_DIVIDER.join(parts).decode()], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.searchsorted(np.cumsum(self.bytes_of[ids]), np.cumsum([len(p) for p in parts])) + 1
        return ids, np.diff(ends, prepend=0)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        whole = [not self.by_part or _INNER_SPACE(t) is not None or any(x in t for x in self.not_in_parts) for t in texts]
        data = [b"" if w else t.encode() for w, t in zip(whole, texts)]
        text_ends = np.cumsum([0, *map(len, data)])
        data = b"".join(data)
        letters = np.frombuffer(data, np.uint8)
        opens = np.append(letters == ord(" "), False)
        opens[1:-1] |= _piece_ends(letters)
        opens[text_ends] = True
        starts = np.flatnonzero(opens[:-1])
        ends = np.append(starts[1:], len(letters))[:len(starts)]
        names, first, part = np.unique(hashes(letters.astype(np.uint64) + np.uint64(1), starts, ends), return_index=True, return_inverse=True)
        at, known = self.known.find(names)
        if not known.all():
            new = first[~known]
            parts = [data[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            # A word of ASCII letters is a single piece, which the vocabulary's model takes as it is.
            words = np.array([p.removeprefix(b" ").isalpha() for p in parts], bool)
            for chosen, encode in ((words, self._encode_words), (~words, self._encode_parts)):
                if chosen.any():
                    self.known.add(names[~known][chosen], *encode(list(compress(parts, chosen))))
            at, _ = self.known.find(names)
        self.known.uses[at] += np.bincount(part, minlength=len(names))
        sizes = self.known.sizes[at][part]
        ids = self.known.ids[_ranges(self.known.starts[at][part], sizes)]
        self.known.shrink()
        cuts = np.append(0, np.cumsum(sizes))[np.searchsorted(starts, text_ends)].tolist()
        rest = iter(self._encode([t for w, t in zip(whole, texts) if w]))
        return [(next(rest) if w else ids[a:b]).astype("<u4").tobytes() for w, a, b in zip(whole, cuts, cuts[1:])]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a file, made once per process."""
    return TextEncoder(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_files(docs: DataFrame, path: str, *, end_id: int, vocabulary: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append `end_id` to each, and write the files to a new folder.

    A null text is encoded as an empty one. Null document ids come first, and repeated ones lie
    side by side, by text. `vocabulary` is a tokenizers file that exists on every machine; by
    default the byte-level one in the folder that TOKENIZER_DIR names.
    """
    ship_library(docs.sparkSession)
    vocabulary = vocabulary or default_vocabulary()
    size = Tokenizer.from_file(vocabulary).get_vocab_size()
    width = max(size - 1, end_id, 1).bit_length()
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = text_encoder(vocabulary), TaskContext.get().partitionId()
        first, doc_ids, offsets, held = 0, [], [0], []

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            rows = [[shard], [first], [doc_ids], [offsets], [width], [pack(ids, width)]]
            return pa.record_batch([pa.array(v, t) for v, t in zip(rows, types)], names=names)

        for batch in batches:
            texts = ["" if t is None else t for t in batch.column("text").to_pylist()]
            types = [pa.int32(), pa.int64(), pa.list_(batch.column("id").type), pa.list_(pa.int64()), pa.int32(), pa.binary()]
            keys = iter(batch.column("id").to_pylist())
            for some in slices(texts, ENCODED_CHARS) if texts else ():
                for ids in encoder.encode(some):
                    doc_ids.append(next(keys))
                    held.append(ids + end)
                    offsets.append(offsets[-1] + len(ids) // 4 + 1)
                    if offsets[-1] >= BLOCK_TOKENS:
                        yield block()
                        first, doc_ids, offsets, held = first + offsets[-1], [], [0], []
        if doc_ids:
            yield block()

    kind = docs.select(docs[id_col]).schema[0].dataType.simpleString()
    schema = (f"shard int, first_token bigint, doc_ids array<{kind}>, offsets array<bigint>, width int, packed binary")
    names = ["shard", "first_token", "doc_ids", "offsets", "width", "packed"]
    (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(blocks, schema).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: doc_id, start, n_tokens and ids.

    `start` counts the ids of all documents before it; `ids` are little-endian 32-bit integers.
    """
    ship_library(spark)
    blocks = spark.read.parquet(path)
    # One row per written partition, so a single task can add them up.
    ends = blocks.groupBy("shard").agg(F.max(F.col("first_token") + F.element_at("offsets", -1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    bases = ends.select("shard", F.coalesce(before, F.lit(0)).alias("base"))
    placed = blocks.join(F.broadcast(bases), "shard").select(
        "doc_ids", "offsets", "width", "packed", (F.col("base") + F.col("first_token")).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                offsets = row["offsets"].values.to_numpy()
                ids = unpack(row["packed"].as_buffer(), row["width"].as_py(), 0, int(offsets[-1])).tobytes()
                yield pa.record_batch([
                    row["doc_ids"].values, pa.array(offsets[:-1] + row["start"].as_py()), pa.array(np.diff(offsets)),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(offsets, offsets[1:])], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.mapInArrow(documents, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")
