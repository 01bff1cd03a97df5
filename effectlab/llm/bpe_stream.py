"""Byte-pair encoding as a stream: constant memory for words of any length.

Byte-pair encoding applies its merges by rank over a whole word, so a token is final only when
no later character can change it. How far such an influence reaches back is a property of the
merge list. `sufficient_lookahead` computes it once; the encoder then emits every token that
ends further than that before the end of what it has read, drops it and reads on. The decoder
likewise turns ids into text piece by piece, holding back only an unfinished character.

Works from vocabulary files of the tokenizers library that lower-case text, drop white space
and mark word ends; encodes and decodes as that library does with the same file.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from effectlab.llm.common import per_text, with_fields

#: Distinct strings between white space whose ids a worker process remembers.
CACHE_WORDS = 400_000
#: Ids that are decoded at once.
DECODED_IDS = 65_536
_NONE = 1 << 62


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes, in order, for the
    characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {b: chr(b if b in own else 0x100 + others.index(b)) for b in range(256)}


def sufficient_lookahead(merges: list[tuple[str, str]], length=len) -> int:
    """Characters after which a token boundary cannot change any more, whatever follows.

    Text that arrives later acts through merges of rising rank, each reaching further left than
    the one before. A merge (a, b) that happens, or not, at a changed boundary moves the change
    to the start of a. It can hand it on only to a later merge whose right part is a itself,
    which may be taken away, or begins with the merged ab, which may now exist. The result is
    the longest way that such a chain can go.
    """
    taken: dict[str, int] = {}  # token: furthest its start can change when it is merged to the right
    made: dict[str, int] = {}  # token: the same where it, or a token that it begins with, is made
    furthest = 0
    for a, b in merges:
        start = max(taken.get(b, 0), made.get(b, 0)) + length(a)
        taken[a] = max(taken.get(a, 0), start)
        made[a + b] = max(made.get(a, 0), start)
        furthest = max(furthest, start)
    return furthest


def _unspaced(text: str) -> list[str]:
    """The parts between Unicode white space, which U+001C to U+001F are not."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return re.split(r"[^\S\x1c-\x1f]+", text)
    return text.split()


class Vocabulary:
    """Merges and tokens of a vocabulary file, with what encoding and decoding remember."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        if spec["decoder"] is not None or not model["end_of_word_suffix"] or not split["invert"]:
            raise ValueError("the vocabulary file must mark word ends and have no decoder")
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        if len({a + b for a, b in merges}) < len(merges):
            raise ValueError("two merges make the same token")
        # Rank and new id in one number, so that the least is the next merge.
        self.pairs = {(self.ids[a], self.ids[b]): rank << 24 | self.ids[a + b] for rank, (a, b) in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges, lambda t: len(t.removesuffix(self.end)))
        self.window = 2 * self.lookahead + 2 * max(map(len, self.ids))
        self.characters = byte_characters()
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words: dict[str, bytes] = {}

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to a list of ids, in place, by rank and from the left."""
        get = self.pairs.get
        ranks = [get(p, _NONE) for p in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != _NONE:
            i = ranks.index(best)
            ids[i:i + 2] = [best & 0xFFFFFF]
            del ranks[i]
            if i:
                ranks[i - 1] = get((ids[i - 1], ids[i]), _NONE)
            if i < len(ranks):
                ranks[i] = get((ids[i], ids[i + 1]), _NONE)
        return ids

    def stream(self, characters: Iterable[str], window: int | None = None) -> Iterator[int]:
        """Ids of one word from a stream of its byte characters, holding at most a window."""
        window = window or self.window
        held: list[str] = []
        for c in characters:
            held.append(c)
            if len(held) > window:  # the newest one may be the last and then has another id
                done, at = 0, 0
                for i in self.merge([self.ids[x] for x in held[:-1]]):
                    at += len(self.tokens[i])
                    if at >= window - self.lookahead:
                        break
                    yield i
                    done = at
                del held[:done]
        if held:
            yield from self.merge([*(self.ids[x] for x in held[:-1]), self.ids[held[-1] + self.end]])

    def encode_word(self, word: str) -> bytes:
        """Ids of text without white space, as little-endian 32-bit integers."""
        word = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()  # sigma ignores its place
        ids = [i for piece in self.pieces(word) for i in self.stream(map(self.characters.__getitem__, piece.encode()))]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian 32-bit integers."""
        if self.specials and "<|" in text:
            parts = self.specials.split(text)
        else:
            parts = [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
                continue
            for word in _unspaced(part):
                ids = self.words.get(word)
                if ids is None:
                    ids = self.encode_word(word)
                    if len(self.words) < CACHE_WORDS and len(word) < 64:
                        self.words[word] = ids
                out.append(ids)
        return b"".join(out)

    @cached_property
    def token_names(self) -> dict[int, tuple[bytes, bool]]:
        """Each id's token as the file writes it, in UTF-8; a space follows every one."""
        return {i: (t.encode() + b" ", True) for i, t in self.tokens.items()}

    @cached_property
    def token_bytes(self) -> dict[int, tuple[bytes, bool]]:
        """The bytes of text that each id stands for, with a space if a word ends there, and whether it does."""
        byte, found = {c: b for b, c in self.characters.items()}, {}
        for i, t in self.tokens.items():
            ends = t in self.special or t.endswith(self.end)
            text = t.encode() if t in self.special else bytes(map(byte.__getitem__, t.removesuffix(self.end)))
            found[i] = text + b" " * ends, ends
        return found

    def decode(self, ids: bytes, *, readable: bool = False) -> str:
        """The text of ids, piece by piece through a TextStream."""
        stream, numbers = TextStream(self, readable=readable), np.frombuffer(ids, "<u4")
        parts = [stream.feed(numbers[i:i + DECODED_IDS].tolist()) for i in range(0, len(numbers), DECODED_IDS)]
        return "".join([*parts, stream.close()])


class TextStream:
    """Turns ids into text as they arrive.

    Readable text has a space between words, and U+FFFD for bytes that are not UTF-8. Otherwise
    it is the library's text for a file without a decoder: tokens joined by spaces. The state is
    the bytes of an unfinished character and whether a space comes before the next token.
    """

    def __init__(self, vocabulary: Vocabulary, *, readable: bool = True):
        self.parts = vocabulary.token_bytes if readable else vocabulary.token_names
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self.between = False

    def feed(self, ids: Iterable[int]) -> str:
        found = [self.parts[i] for i in ids]
        if not found:
            return ""
        data = b" " * self.between + b"".join([text for text, _ in found])
        self.between = found[-1][1]
        return self.utf8.decode(data[:-1] if self.between else data)

    def close(self) -> str:
        return self.utf8.decode(b"", True)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once per process."""
    return Vocabulary(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def with_round_trip(docs: DataFrame, *, text_col: str = "text", path: str | None = None,
                    readable: bool = False) -> DataFrame:
    """`docs` plus n_tokens, ids (little-endian 32-bit integers) and decoded text.

    The text is `readable`, or as the tokenizers library decodes with the same file.

    A null text is encoded as an empty one, which has no ids. Special tokens written out in a
    text get their own ids. `path` must exist on every machine; by default it is the word
    vocabulary in the folder that TOKENIZER_DIR names. Columns of the same names are replaced.
    """
    path = path or default_vocabulary()

    def start():
        v = vocabulary(path)

        def run(texts: list[str]) -> pd.DataFrame:
            ids = [v.encode(t) for t in texts]
            return pd.DataFrame({"n_tokens": [len(x) // 4 for x in ids], "ids": ids,
                                 "decoded": [v.decode(x, readable=readable) for x in ids]})
        return run

    return with_fields(docs, per_text(docs[text_col], "n_tokens bigint, ids binary, decoded string", start),
                       ["n_tokens", "ids", "decoded"])
