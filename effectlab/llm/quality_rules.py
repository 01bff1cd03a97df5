"""Quality of documents by weak supervision: simple rules vote, and their accuracies are learned.

Each rule looks at a few measures of a text and votes good, votes bad or abstains. Nobody
labels documents: expectation-maximisation over the votes of all documents estimates how often
each rule votes each way on good and on bad text, and with that the probability that a
document is good, given all of its votes together.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.llm.common import per_text, with_fields, written

MEASURES = {
    "n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
    "n_repeat_words": "bigint", "n_lines": "bigint", "n_marks": "bigint", "n_capitals": "bigint",
    "n_small_letters": "bigint", "n_doubled_words": "bigint", "n_distinct_words": "bigint",
}
_SPACES = [0x20, *range(0x09, 0x0E)]
_SYMBOLS = list(b"#*$%&|<>")
_MARKS = [c for c in range(0x21, 0x7F) if not chr(c).isalnum()]


@dataclass(frozen=True)
class Rule:
    """SQL conditions over the measures; where both or neither hold, the rule abstains."""
    name: str
    good: str
    bad: str


RULES = (
    Rule("word_length", "word_chars between 3 * n_words - 20 and 10 * n_words + 20", "word_chars > 14 * n_words + 20"),
    Rule("symbols", "n_symbols <= 0.02 * n_words + 1", "n_symbols > 0.1 * n_words + 3"),
    Rule("marks", "n_marks <= 0.4 * n_words + 8", "n_marks > 0.8 * n_words + 10"),
    Rule("capitals", "n_capitals <= 0.2 * n_small_letters + 10", "n_capitals > n_small_letters + 20"),
    Rule("repeated_lines", "n_dup_lines <= 0.1 * n_lines + 1", "n_dup_lines > 0.4 * n_lines + 1"),
    Rule("repeated_words", "n_repeat_words <= 0.1 * n_words + 10", "n_repeat_words > 0.4 * n_words + 10"),
    Rule("doubled_words", "n_doubled_words <= 0.02 * n_words + 1", "n_doubled_words > 0.2 * n_words + 3"),
    Rule("vocabulary", "n_distinct_words + 10 > 4 * sqrt(n_words)", "n_distinct_words + 5 < 2 * sqrt(n_words)"),
)


def measure(text: str) -> tuple[int, ...]:
    """The measures of one text, in the order of MEASURES.

    Words are separated by ASCII white space. A line counts if it has a word, as repeated if it
    equals an earlier one. A word is repeated if one of the three-word windows over it occurs
    more than once, and doubled if it equals the word before it. Marks are ASCII punctuation; letter case is counted for ASCII letters.
    """
    data = text.encode()
    words = data.split()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        first: dict[tuple, int] = {}
        covered = bytearray(len(words))
        for i, w in enumerate(windows):
            j = first.setdefault(w, i)
            if j != i:
                covered[i:i + 3] = covered[j:j + 3] = b"\1\1\1"
        repeated = sum(covered)
    return (len(words), int(counts[:128].sum() + counts[192:].sum() - counts[_SPACES].sum()),
            int(counts[_SYMBOLS].sum()), len(lines) - len(set(lines)), repeated, len(lines),
            int(counts[_MARKS].sum()), int(counts[65:91].sum()), int(counts[97:123].sum()),
            sum(map(eq, words, words[1:])), len(set(words)))


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` plus the measures of its texts; a null text counts as empty."""
    def start():
        return lambda texts: pd.DataFrame([measure(t) for t in texts], columns=list(MEASURES))

    schema = ", ".join(f"{k} {v}" for k, v in MEASURES.items())
    return with_fields(docs, per_text(docs[text_col], schema, start), list(MEASURES))


def _outcomes(votes: np.ndarray) -> np.ndarray:
    """By pattern and rule, a 1 at the place of its vote: bad, none, good."""
    return np.eye(3)[votes + 1]


def fit_votes(votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-9) -> tuple[float, np.ndarray]:
    """Share of good documents and probabilities of votes, by expectation-maximisation.

    `votes` has a row for each pattern of votes (-1 bad, 0 abstain, 1 good), `counts` its number
    of documents. The probabilities are indexed by class (bad, good), rule and vote + 1. The
    start assumes that documents with a bad vote are mostly bad; a small count is added so that
    no vote has probability zero.
    """
    chosen = _outcomes(votes)
    good = np.where((votes < 0).any(1), 0.1, 0.95)
    while True:
        each = np.stack([1 - good, good]) * counts
        seen = np.einsum("cp,prv->crv", each, chosen) + 0.1
        rates = seen / seen.sum(2, keepdims=True)
        share = (each[1].sum() + 0.1) / (counts.sum() + 0.2)
        new = posterior(votes, share, rates)
        if np.abs(new - good).max(initial=0) < tolerance:
            return float(share), rates
        good = new


def posterior(votes: np.ndarray, share: float, rates: np.ndarray) -> np.ndarray:
    """Probability that a document with these votes is good."""
    log = np.log([1 - share, share])[:, None] + np.einsum("prv,crv->cp", _outcomes(votes), np.log(rates))
    return 1 / (1 + np.exp(np.clip(log[0] - log[1], -700, 700)))


def with_quality(docs: DataFrame, *, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`docs` plus the measures of its texts and `quality`, the probability of being good.

    Every row counts, repeated ones included; an empty table gives an empty result. Only the
    number of documents per pattern of votes is collected, at most 3 to the number of rules.
    A text without a word has quality 0.
    Columns named like a measure, `quality` or `votes` are replaced.
    """
    measured = with_measures(docs, text_col)
    votes = [F.expr(f"int(coalesce({r.good}, false)) - int(coalesce({r.bad}, false))") for r in rules]
    voted = written(measured.drop("quality").withColumn(
        "votes", F.concat_ws(",", *[v.cast("string") for v in votes])), "votes")
    patterns = voted.groupBy("votes").count().toPandas()
    matrix = np.array([x.split(",") for x in patterns["votes"]], int).reshape(-1, len(rules))
    share, rates = fit_votes(matrix, patterns["count"].to_numpy(float))
    scores = voted.sparkSession.createDataFrame(
        list(zip(patterns["votes"].tolist(), posterior(matrix, share, rates).tolist())),
        "votes string, quality double")
    scored = voted.join(F.broadcast(scores), "votes").drop("votes")
    return scored.withColumn("quality", F.when(F.col("n_words") > 0, F.col("quality")).otherwise(0.0))


def keep_good(docs: DataFrame, *, text_col: str = "text", min_quality: float = 0.5) -> DataFrame:
    """The documents that are good with at least this probability, with the columns of `docs`."""
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[text_col].alias("_text"))
    return with_quality(packed, text_col="_text").filter(F.col("quality") >= min_quality).select("doc.*")
