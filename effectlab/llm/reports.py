"""Reports over a folder of corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

import uuid
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.llm import (ball_codes, bpe_stream, byte_cnn, mixing, multi_index, nb_svm, pii_segments, quality_rules,
                           recompression, simhash, token_files, url_filter)
from effectlab.llm.common import bounded_sample, written
from effectlab.operators.joins import lookup_join
from effectlab.session import checkpoint_root
from effectlab.sources.tables import read_table


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, whether it fails two fixed limits, and whether it is kept.

    The limits are 50 words, and half of the words lying in repeated three-word windows. Of the
    rest, documents stay that the voting rules find more likely good than bad.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    measured = quality_rules.with_quality(docs)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's word-vocabulary ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe_stream.with_round_trip(docs).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near-duplicates it is in."""
    docs = read_table(spark, folder, "documents")
    return simhash.near_duplicates(docs, shingle_words=4, radius=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token files, read them back and digest each one's ids."""
    path = f"{checkpoint_root(spark)}/effectlab-llm/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, folder, "documents"), path, end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.with_copies(docs, SOURCE_WEIGHTS, total=1.5, max_repeats=2.0).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the language column of three quarters of them."""
    docs = read_table(spark, folder, "documents")
    network = byte_cnn.fit_languages(docs.filter(~_held_out(4, 2)))
    return byte_cnn.with_language(docs.select("doc_id", "text"), network).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = bounded_sample(read_table(spark, folder, "labels").select("doc_id", "quality").filter(
        ~_held_out(3, 1) & F.col("quality").isNotNull()), "doc_id", nb_svm.TRAIN_ROWS)
    model = nb_svm.fit_quality(docs.join(F.broadcast(labels), "doc_id"))
    return nb_svm.with_score(docs, model).select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as text.

    A digest covers the spans that fixed patterns recognise; the model adds further ones.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = pii_segments.with_personal_data(docs, pii_segments.fit_segments(docs))

    def listed(condition: str) -> Column:
        return F.expr(f"array_join(transform(filter(spans, s -> {condition}), "
                      "s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = '{k}')))").alias(f"n_{k}") for k in pii_segments.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("s.by_pattern"), 256).alias("base_sha256"),
                        listed("true").alias("spans"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one, searched among all."""
    return multi_index.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


URL_RULES = (
    url_filter.Rule("net/", blocks=True), url_filter.Rule("example.net/en/", blocks=False),
    url_filter.Rule("example.com/de/", blocks=True), url_filter.Rule("org/fr/", blocks=False),
)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, by the rules or else by the trees."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "blocked")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of 20 words or more that also start earlier, and a
    digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return recompression.drop_repeated_passages(docs, window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code of every vector, with its error and that of all vectors with the same label."""
    coded, codebooks = ball_codes.encode_vectors(read_table(spark, folder, "embeddings"), parts=4, entries=256, rounds=4)
    coded = written(coded.select("vec_id", "label", "code", "error"), "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return lookup_join(coded, by_label, "label", {"label_error": "label_error"}, level="label").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
