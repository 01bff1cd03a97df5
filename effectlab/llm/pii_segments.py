"""Personal data found by a semi-Markov conditional random field.

The model splits a stretch of text into segments and gives each a kind of personal data or
none. Features describe whole segments (their shape, digits, check sums, what is next to them),
and dynamic programming over all segmentations finds boundaries and kinds together. It is
trained on the spans that fixed patterns recognise, and finds more of the like: the patterns'
own spans always stay, the model adds those that overlap none of them.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.llm.common import bounded_sample, free_name, per_text, with_fields, written
from effectlab.llm.pii_patterns import KINDS, is_card, is_ip, pattern_spans

#: No personal data, then the kinds.
LABELS = ("none", *KINDS)
#: Tokens of the longest segment of personal data. Text of no kind goes token by token.
MAX_TOKENS = 24
#: Texts that the model is trained on, chosen by a hash of their ids if there are more.
TRAIN_ROWS = 4_000
#: Examples of each kind, and of none, that the model is trained on, chosen by a hash if there are more.
TRAIN_EXAMPLES = 200
#: Tokens of an example; longer stretches make several.
EXAMPLE_TOKENS = 40

# A stretch starts where a digit or @ occurs and goes on over parts that hold digits too; it is
# then widened to the left, up to white space. Elsewhere there is nothing to decide.
_STRETCH = re.compile(r"[0-9@]\S*+(?: [^\s0-9@]{0,3}[0-9]\S*+)*+")
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|(?:(?![A-Za-z])[^\W\d_])+|.", re.DOTALL)
# Shapes of letters and digits side by side.
_WORD = re.compile("[a9]+")
_JOINS = frozenset("@._%+-")


def stretches(text: str) -> list[tuple[int, int]]:
    """Where personal data can be: the parts of a text around digits and @."""
    found, free = [], 0
    for m in _STRETCH.finditer(text):
        start = m.start()
        while start > free and not text[start - 1].isspace():
            start -= 1
        found.append((start, free := m.end()))
    return found


@lru_cache(maxsize=200_000)
def _shape(token: str) -> str:
    return str(min(len(token), 20)) if token[0] in "0123456789" else "a" if token[0].isalpha() else token[0]


def _cuts(shapes: tuple[str, ...], i: int) -> bool:
    """Whether letters of two scripts meet at this place, so that it is inside a word."""
    return 0 < i < len(shapes) and shapes[i - 1] == shapes[i] == "a"


def _features(tokens: tuple[str, ...], shapes: tuple[str, ...], i: int, j: int) -> tuple[str, ...]:
    """Descriptions of the segment of tokens i to j."""
    inside = shapes[i:j]
    digits = sum(int(s) for s in inside if s.isdecimal())
    kinds = "".join("9" if s.isdecimal() else s for s in inside)
    before, after = shapes[i - 1][0] if i else "", shapes[j][0] if j < len(shapes) else ""
    size = f"digits {min(digits, 20)}"
    if "@" in inside:  # words of letters, digits or both are alike here, and so are marks around that end an address
        kinds = _WORD.sub("a", kinds)
        size = "address" if "@" in inside[1:-1] and kinds[-1] in "a-" and not _cuts(shapes, i) and not _cuts(shapes, j) else "no address"
        before, after = (c if c in _JOINS or c.isalnum() else "" for c in (before, after))
    found = [size, f"marks {''.join(sorted(set(kinds)))}", f"first {kinds[0]}", f"last {kinds[-1]}",
             f"before {before} {kinds[0]}", f"after {kinds[-1]} {after}"]
    if kinds == "9.9.9.9":
        found.append(f"address {is_ip(''.join(tokens[i:j]))}")
    elif 16 <= digits <= 19 and not set(kinds) - set("9 -"):
        found.append(f"check sum {is_card(''.join(tokens[i:j]))}")
    else:
        found.append(f"whole {kinds}")
    return tuple(found)


def _generic(tokens: list[str]) -> tuple[str, ...]:
    """The tokens with all that features ignore made equal, so that results can be reused."""
    checked = tokens.count(".") >= 3 or sum(len(t) for t in tokens if t[0] in "0123456789") >= 16
    return tuple("a" if t[0].isalpha() else t if checked or not t[0].isdecimal() else "1" * min(len(t), 20)
                 for t in tokens)


@lru_cache(maxsize=50_000)
def _seen(tokens: tuple[str, ...]) -> str:
    """All that features see of generic tokens: their shapes and the outcomes of tests, not the digits."""
    shapes = tuple(map(_shape, tokens))
    if not any(t[0] in "0123456789" and t.strip("1") for t in tokens):
        return repr(shapes)
    last = {(i, j): _features(tokens, shapes, i, j)[-1] for j in range(1, len(tokens) + 1) for i in _starts(shapes, j)
            if shapes[i].isdecimal() and shapes[j - 1].isdecimal()}
    return repr((shapes, [(*at, f) for at, f in last.items() if f.startswith(("address", "check sum"))]))


def _starts(shapes: tuple[str, ...], end: int) -> list[int]:
    """Where a segment with this end may start: one token before, or more for personal data,
    which neither begins nor ends with white space."""
    if shapes[end - 1].isspace():
        return [end - 1]
    return [i for i in range(max(0, end - MAX_TOKENS), end) if i == end - 1 or not shapes[i].isspace()]


class SegmentModel:
    """Weights of features by label, and of neighbouring labels."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}
        self.steps = np.zeros((len(LABELS), len(LABELS)))

    def _score(self, features: tuple[str, ...], single: bool) -> np.ndarray:
        """By label; only a single token can be none. A segment with text on both sides of an @ can
        be an e-mail address, with or without digits; the other kinds need a digit and hold no @."""
        score = sum((self.weights[f] for f in features if f in self.weights), np.zeros(len(LABELS)))
        if features[0] in ("digits 0", "no address"):
            score[1:] = -np.inf
        elif features[0] == "address":
            score[[k for k, label in enumerate(LABELS) if label not in ("none", "email")]] = -np.inf
        return score if single else np.r_[-np.inf, score[1:]]

    def fit(self, examples: list[tuple[tuple[str, ...], list[tuple[int, int, int]]]], counts: list[int], *,
            epochs: int = 8, rate: float = 0.3, shrink: float = 1e-3) -> None:
        """Raise the likelihood of the given segmentations, (start, end, label), by gradient steps.

        Expected features come from sums over all segmentations, computed forwards and backwards.
        """
        squares: dict[str, np.ndarray] = defaultdict(lambda: np.full(len(LABELS), 1e-2))
        prepared = []
        for tokens, _ in examples:
            shapes = tuple(map(_shape, tokens))
            prepared.append({(i, j): _features(tokens, shapes, i, j)
                             for j in range(1, len(tokens) + 1) for i in _starts(shapes, j)})
        for _ in range(epochs):
            for (tokens, gold), found, count in zip(examples, prepared, counts):
                n, by_end = len(tokens), defaultdict(list)
                for (i, j), features in found.items():
                    by_end[j].append((i, self._score(features, j == i + 1)))
                ahead = np.full((n + 1, len(LABELS)), -np.inf)
                ahead[0, 0] = 0.0
                for j in range(1, n + 1):
                    ahead[j] = np.logaddexp.reduce([_through(ahead[i], self.steps) + s for i, s in by_end[j]])
                behind = np.full((n + 1, len(LABELS)), -np.inf)
                behind[n] = 0.0
                slopes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(LABELS)))
                turns = np.zeros_like(self.steps)
                total = np.logaddexp.reduce(ahead[n])
                for j in range(n, 0, -1):
                    for i, s in by_end[j]:
                        rest = s + behind[j]
                        pair = np.exp(ahead[i][:, None] + self.steps + rest[None, :] - total)
                        turns -= pair
                        for f in found[i, j]:
                            slopes[f] -= pair.sum(0)
                        behind[i] = np.logaddexp(behind[i], np.logaddexp.reduce(self.steps + rest[None, :], axis=1))
                last = 0
                for i, j, label in gold:
                    turns[last, label] += 1
                    last = label
                    for f in found[i, j]:
                        slopes[f][label] += 1
                turns[0] = turns[:, 0] = 0  # features describe what is beside a segment, also where no example has it
                weight = 1 + np.log(count)
                self.steps += 0.05 * weight * turns
                for f, slope in slopes.items():
                    held = self.weights.setdefault(f, np.zeros(len(LABELS)))
                    slope = weight * slope - shrink * held
                    squares[f] += slope * slope
                    held += rate * slope / np.sqrt(squares[f])

    def decode(self, tokens: tuple[str, ...]) -> list[tuple[int, int, int]]:
        """The best segmentation's segments of personal data: start, end, label."""
        shapes = tuple(map(_shape, tokens))
        best = [np.r_[0.0, np.full(len(LABELS) - 1, -np.inf)]]
        back: list[list[tuple[int, int]]] = [[]]
        for j in range(1, len(tokens) + 1):
            starts = _starts(shapes, j)
            ways = np.stack([best[i] for i in starts])[:, :, None] + self.steps
            scores = ways.max(1) + np.stack([self._score(_features(tokens, shapes, i, j), j == i + 1) for i in starts])
            chosen = scores.argmax(0)
            best.append(scores.max(0))
            back.append([(starts[k], int(ways[k, :, label].argmax())) for label, k in enumerate(chosen)])
        j, label, found = len(tokens), int(best[-1].argmax()), []
        while j:
            i, before = back[j][label]
            if label:
                found.append((i, j, label))
            j, label = i, before
        return found[::-1]


def _through(scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    return np.logaddexp.reduce(scores[:, None] + steps, axis=0)


def _example(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, int, int]] | None:
    """The segmentation that marks these spans; None where one cuts through a token, or an address through a word."""
    at, place = 0, {0: 0}
    tokens = _TOKEN.findall(text)
    for k, t in enumerate(tokens):
        place[at := at + len(t)] = k + 1
    shapes = tuple(map(_shape, tokens))
    gold, free = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start not in place or end not in place or place[end] - place[start] > MAX_TOKENS:
            return None
        if kind == "email" and (_cuts(shapes, place[start]) or _cuts(shapes, place[end])):
            return None
        if place[start] >= free:
            gold += [(k, k + 1, 0) for k in range(free, place[start])]
            gold.append((place[start], free := place[end], LABELS.index(kind)))
    return gold + [(k, k + 1, 0) for k in range(free, len(tokens))]


def _examples(text: str) -> Iterator[tuple[str, list[str], str]]:
    """What features see of each part of a stretch, the kinds in it, and its tokens and segmentation."""
    gold = _example(text, pattern_spans(text)) or []
    tokens = _generic(_TOKEN.findall(text)) if gold else ()
    first = 0
    for k, (_, end, _) in enumerate(gold):
        start = gold[first][0]
        if k + 1 == len(gold) or gold[k + 1][1] - start > EXAMPLE_TOKENS:
            part = tokens[start:end]
            segments = [(i - start, j - start, label) for i, j, label in gold[first:k + 1]]
            kinds = sorted({label for *_, label in segments} - {0}) or [0]
            yield f"{_seen(part)} {segments}", [LABELS[label] for label in kinds], json.dumps([part, segments])
            first = k + 1


def fit_segments(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 max_rows: int = TRAIN_ROWS) -> SegmentModel:
    """Train on what the patterns recognise in a sample of the texts that hold a digit or @.

    All stretches of these texts count. Those that features cannot tell apart are one example,
    whose place in the choice is the least hash of their places, so that frequent ones are likely
    but not certain to be chosen. Without any, the model finds nothing.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(F.col("text").rlike("[0-9@]"))

    def start():
        return lambda texts: pd.DataFrame({"found": [
            [dict(zip(("seen", "kinds", "example"), x)) for a, b in stretches(t) for x in _examples(t[a:b])] for t in texts]})

    train = bounded_sample(rows, "id", max_rows)
    schema = "found array<struct<seen: string, kinds: array<string>, example: string>>"
    train = with_fields(train, per_text(train["text"], schema, start), ["found"])
    train = train.select("id", F.posexplode("found").alias("at", "found")).groupBy("found.seen", "found.kinds").agg(
        F.min("found.example").alias("example"), F.count("*").alias("n"), F.min(F.xxhash64("id", "at")).alias("place"))
    train = written(train, "stretches")
    chosen = [train.filter(F.array_contains("kinds", kind)).orderBy("place", "seen").limit(TRAIN_EXAMPLES) for kind in LABELS]
    examples = {r.example: r.n for r in reduce(DataFrame.unionAll, chosen).orderBy("place", "seen").collect()}
    model = SegmentModel()
    model.fit([(tuple(tokens), gold) for tokens, gold in map(json.loads, examples)], list(examples.values()))
    return model


class Finder:
    """Finds the personal data of whole texts, remembering stretches that are alike."""

    def __init__(self, model: SegmentModel):
        self.decode = lru_cache(maxsize=50_000)(model.decode)

    def find(self, text: str) -> list[tuple[str, int, int, bool]]:
        """(kind, start, end, whether a pattern found it) by kind, then start."""
        base = pattern_spans(text)
        found = [(*s, True) for s in base]
        taken = sorted((a, b) for _, a, b in base)
        for start, end in stretches(text):
            tokens = _TOKEN.findall(text[start:end])
            segments = self.decode(_generic(tokens)) if len(tokens) <= 200 else self.decode.__wrapped__(_generic(tokens))
            ends = np.cumsum([start, *map(len, tokens)]).tolist() if segments else []
            for i, j, label in segments:
                k = bisect_left(taken, (ends[j], 0))
                if not (k and max(b for _, b in taken[max(0, k - len(KINDS)):k]) > ends[i]):
                    found.append((LABELS[label], ends[i], ends[j], False))
        return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def with_personal_data(docs: DataFrame, model: SegmentModel, *, text_col: str = "text") -> DataFrame:
    """`docs` plus `spans`: kind, start, end (code points, end exclusive) and by_pattern.

    Spans are ordered by kind, then start. A null or empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        finder, names = Finder(shared.value), ("kind", "start", "end", "by_pattern")
        return lambda texts: pd.DataFrame({"spans": [[dict(zip(names, s)) for s in finder.find(t)] for t in texts]})

    schema = "spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
    return with_fields(docs, per_text(docs[text_col], schema, start), ["spans"])


def masked(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping ones as one."""
    out, free = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= free:
            out += [text[free:start], f"<{kind}>"]
        free = max(free, end)
    return "".join([*out, text[free:]])


def mask_personal_data(docs: DataFrame, model: SegmentModel, *, text_col: str = "text") -> DataFrame:
    """`docs` with the personal data in its texts masked.

    Null texts stay null and empty ones empty; texts of any length are searched in full, and equal
    ones masked alike. Other columns are kept, whatever their names; an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        finder = Finder(shared.value)
        return lambda texts: pd.DataFrame({"clean": [masked(t, finder.find(t)) for t in texts]})

    clean = per_text(docs[text_col], "clean string", start)
    name = free_name(docs, "masked")
    packed = docs.select(*[docs[c] for c in docs.columns], clean.alias(name))
    return packed.select(*[F.when(packed[c].isNotNull(), F.col(name)["clean"]).alias(c)
                           if c == text_col else packed[c] for c in docs.columns])
