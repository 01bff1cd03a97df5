"""Language identification by a small convolutional network over bytes.

Texts are cut into windows of fixed length. Filters of several widths slide over a window's
bytes, each keeps its highest response, and a softmax turns these into probabilities of the
languages. A text's probabilities are the mean over all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.llm.common import per_text, with_fields, written
from effectlab.operators.joins import lookup_join

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Labelled texts that the network is trained on, equally many of each language that has them.
TRAIN_ROWS = 3_000
#: Windows of these texts that it is trained on, drawn from all of their windows.
TRAIN_WINDOWS = 9_000
#: Windows that go through the network at once.
BATCH = 64
#: Language of a text that is null or has no letter.
UNKNOWN = "und"


def windows(text: str) -> np.ndarray:
    """The whole text's UTF-8 bytes as rows of WINDOW bytes, the last filled up with zeros."""
    data = text.encode()
    return np.frombuffer(data.ljust(max(1, -(-len(data) // WINDOW)) * WINDOW, b"\0"), np.uint8).reshape(-1, WINDOW)


def highest(responses: np.ndarray) -> np.ndarray:
    """The maximum over places (axis 1), by folding halves, which runs on long rows of memory."""
    half = 1 << ((responses.shape[1] - 1).bit_length() - 1)
    responses = np.maximum(responses[:, :half], responses[:, -half:])
    while half > 1:
        half //= 2
        responses = np.maximum(responses[:, :half], responses[:, half:])
    return responses[:, 0]


class ByteNetwork:
    """Filters as one table per width: response of each filter to each byte at each place."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.weights = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def _responses(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Per width, the filters' responses by window and place."""
        data = rows.ravel().astype(np.intp)
        for table in self.tables:
            out = np.take(table[0], data, axis=0)
            for k in range(1, len(table)):
                out[:-k] += np.take(table[k], data[k:], axis=0)
            yield out.reshape(len(rows), WINDOW, FILTERS)[:, :WINDOW - len(table) + 1]

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights[:-1] + self.weights[-1]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        return np.concatenate([self._softmax(np.concatenate(
            [highest(r) for r in self._responses(rows[i:i + BATCH])], axis=1)) for i in range(0, len(rows), BATCH)])

    def train(self, rows: np.ndarray, labels: np.ndarray, *, epochs: int = 6, batch: int = 64, rate: float = 0.1,
              seed: int = 0) -> None:
        """Fit to labelled windows by gradient descent with a step size per parameter (Adagrad)."""
        rng = np.random.default_rng(seed)
        parameters = [*self.tables, self.weights]
        squares = [np.full_like(p, 1e-3) for p in parameters]
        for _ in range(epochs):
            for some in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // batch)):
                x, responses = rows[some], list(self._responses(rows[some]))
                best = [r.argmax(1) for r in responses]
                pooled = np.concatenate([highest(r) for r in responses], axis=1)
                error = (self._softmax(pooled) - np.eye(len(self.languages), dtype=np.float32)[labels[some]]) / len(some)
                back = np.split(error @ self.weights[:-1].T, len(WIDTHS), axis=1)
                slopes = []
                for table, at, d in zip(self.tables, best, back):
                    slope = np.zeros_like(table)  # only the bytes under each filter's best place count
                    for k in range(len(table)):
                        np.add.at(slope[k], (np.take_along_axis(x, at + k, 1), np.arange(FILTERS)), d)
                    slopes.append(slope)
                slopes.append(np.concatenate([pooled.T @ error, error.sum(0, keepdims=True)]))
                for p, s, g in zip(parameters, squares, slopes):
                    s += g * g
                    p -= rate * g / np.sqrt(s)

    def predict(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        """Language and its probability for each whole text; UNKNOWN and 0 if it has no letter."""
        for text in texts:
            if any(map(str.isalpha, text)):
                mean = self.probabilities(windows(text)).mean(0)
                yield self.languages[int(mean.argmax())], min(1.0, float(mean.max()))
            else:
                yield UNKNOWN, 0.0


def fit_languages(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                  max_rows: int = TRAIN_ROWS) -> ByteNetwork:
    """Train on texts with a language; rows without either are left out.

    Each language gives up to an equal share of `max_rows` texts, chosen by a hash of their ids, so that rare
    ones are learned too. Without any row, the network knows only UNKNOWN.
    """
    rows = labelled.filter(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("lang"))

    counts = written(rows.groupBy("lang").count(), "languages")
    each = max(1, max_rows // max(1, counts.count()))
    ticket = F.pmod(F.xxhash64(F.col("id").cast("string"), F.lit("sample")), F.lit(2**32)) / 2**32
    train = lookup_join(rows, counts, "lang", {"count": "n_texts"}, level="lang").filter(ticket * F.col("n_texts") < each)
    total = train.agg(F.sum(F.greatest(F.ceil(F.octet_length("text") / WINDOW), F.lit(1)))).first()[0] or 1

    def drawn(text: str) -> bytes:
        found = windows(text)
        chosen = np.random.default_rng(crc32(text.encode())).random(len(found)) * total < TRAIN_WINDOWS
        return found[chosen if chosen.any() else slice(1)].tobytes()

    def start():
        return lambda texts: pd.DataFrame({"bytes": [drawn(t) for t in texts]})

    train = with_fields(train, per_text(train["text"], "bytes binary", start), ["bytes"])
    train = train.select("id", "lang", "bytes").toPandas().sort_values(["id", "lang"], kind="stable")
    languages = sorted(set(train["lang"]))
    network = ByteNetwork(languages or [UNKNOWN])
    if languages:
        labels = np.repeat([languages.index(x) for x in train["lang"]], [len(x) // WINDOW for x in train["bytes"]])
        network.train(np.frombuffer(b"".join(train["bytes"]), np.uint8).reshape(-1, WINDOW), labels)
    return network


def with_language(docs: DataFrame, network: ByteNetwork, *, text_col: str = "text") -> DataFrame:
    """`docs` plus `lang_pred` and its probability `score`, from all windows of each text.

    Null texts and texts without a letter are UNKNOWN with score 0. Equal texts get equal results, and an
    empty table gives an empty one. Other columns are kept; ones called lang_pred or score are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def start():
        return lambda texts: pd.DataFrame(list(shared.value.predict(texts)), columns=["lang_pred", "score"])

    return with_fields(docs, per_text(docs[text_col], "lang_pred string, score double", start), ["lang_pred", "score"])
