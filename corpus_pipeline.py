"""Prepares a document table for language-model training, stage by stage.

Each stage works on all documents that the one before has kept, and its result is written to
the shared checkpoint folder before the next one starts, so lost machines cost one stage at
most. All stages but the last return the columns of the document table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.llm.bpe_stream import with_round_trip
from effectlab.llm.common import written
from effectlab.llm.mixing import mix_sources
from effectlab.llm.pii_segments import fit_segments, mask_personal_data
from effectlab.llm.quality_rules import keep_good
from effectlab.llm.simhash import drop_near_duplicates
from effectlab.sources.tables import read_table

#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the voting rules find more likely bad than good."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks personal data in the texts; their lengths are counted anew."""
    clean = mask_personal_data(docs, fit_segments(docs))
    return clean.withColumns({c: F.length("text").cast(docs.schema[c].dataType) for c in docs.columns if c == "n_chars"})


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and thins documents until the sources have their weights."""
    return mix_sources(docs, SOURCE_WEIGHTS, total=1.5, max_repeats=2.0)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the texts as token ids and decodes them again to readable text, for comparison."""
    return with_round_trip(docs, readable=True).select("doc_id", "source", "n_tokens", "ids", "decoded")


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
