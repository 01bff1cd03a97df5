"""Mixing document sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectlab.llm.common import free_name, written
from effectlab.operators.joins import lookup_join

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Tickets of a source; what it takes can be set to one part in so many of its words.
TICKETS = 1024
#: Ways to draw the tickets; each source uses the one that brings it nearest to its target.
DRAWS = 8


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weight: Column, *, total: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """`sizes` (one row per source, with its `source_size`) plus each source's `target`.

    The targets add up to `total` times all sizes and follow `weight`, but none exceeds
    `max_repeats` times its source's size; what is cut off is shared again by weight. That is
    the smaller of its cap and level x weight, where the level is found by filling sources up in
    the order in which they reach their caps. One task sorts this table of sources.
    """
    cap = F.col("source_size") * max_repeats
    fills = Window.orderBy(cap / weight, F.col("source").asc_nulls_last())
    before, rest = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * total - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    return (sizes.withColumn("_level", left / F.sum(weight).over(rest))
            .withColumn("target", F.least(cap, F.max("_level").over(everything) * weight)).drop("_level"))


def with_copies(docs: DataFrame, weights: tuple[float, ...], *, text_col: str = "text", source_col: str = "source",
                id_col: str = "doc_id", total: float = 1.5, max_repeats: float = 2.0, seed: int = 0) -> DataFrame:
    """`docs` plus size (words), source_size, target and copies (how often the mix takes it).

    Sources in code-point order, null last, have the given weights, repeating. A source's rate is
    its target over its size. Each document is taken floor(rate) times, and once more if its
    ticket, a number below TICKETS drawn by a hash of its id and the seed, is under the source's
    bar. The bar stands at the fraction of the rate, moved to where the words taken come nearest
    to the target, in the best of DRAWS draws, because a few long documents can otherwise
    outweigh the rest. Reruns agree.
    A source without words has target 0 and is not taken. Columns of the same names are replaced.
    A null text has no words; texts of any length are counted in full; rows that share an id are all taken
    equally often; an empty table gives an empty one.
    """
    added = {"size", "source_size", "target", "copies"}

    def ticket(draw: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.col(draw), F.col(id_col)), F.lit(TICKETS))

    sized = docs.select(*[docs[c] for c in docs.columns if c.lower() not in added], n_words(docs[text_col]).alias("size"))
    draws = sized.select(F.col(source_col).alias("source"), id_col, "size", F.explode(F.sequence(F.lit(1), F.lit(DRAWS))).alias("draw"))
    drawn = written(draws.groupBy("source", "draw", ticket("draw").alias("ticket"))
                    .agg(F.sum("size").alias("words")), "tickets")
    sizes = drawn.filter("draw = 1").groupBy("source").agg(F.sum("words").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    targets = source_targets(sizes.withColumn("_weight", weight), F.col("_weight"), total=total, max_repeats=max_repeats)
    targets = targets.withColumn("whole", F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))))
    targets = written(targets.withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size")), "targets")

    taken = F.sum("words").over(Window.partitionBy("source", "draw").orderBy("ticket"))
    rows = drawn.withColumn("taken", taken).join(
        targets.select(F.col("source").alias("_source"), "missing"), F.col("source").eqNullSafe(F.col("_source")))
    off = F.abs(F.col("taken") - F.col("missing"))
    best = F.min(F.struct(off.alias("off"), "draw", (F.col("ticket") + 1).alias("bar")))
    bars = rows.groupBy("source").agg(best.alias("best"), F.first("missing").alias("missing")).select(
        "source", "best.draw", F.when(F.col("best.off") < F.col("missing"), F.col("best.bar")).otherwise(0).alias("bar"))
    table = targets.join(bars.select(F.col("source").alias("_source"), "draw", "bar"),
                         F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    whole, draw, bar = (free_name(sized, name) for name in ("whole", "draw", "bar"))
    names = {"source_size": "source_size", "target": "target", "whole": whole, "draw": draw, "bar": bar}
    joined = lookup_join(sized, table, source_col, names, level="source")
    return joined.withColumn("copies", (F.col(whole) + (ticket(draw) < F.col(bar)).cast("int")).cast("int")).drop(whole, draw, bar)


def mix_sources(docs: DataFrame, weights: tuple[float, ...], **options: object) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of `docs`."""
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), *[
        docs[options.get(k, v)].alias(v) for k, v in (("text_col", "text"), ("source_col", "source"), ("id_col", "doc_id"))])
    rest = {k: v for k, v in options.items() if not k.endswith("_col")}
    return (with_copies(packed, weights, **rest).filter("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("doc.*"))
