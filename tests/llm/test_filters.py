"""Quality rules, source mixing and URL verdicts on small made-up tables."""

import random

import numpy as np
from pyspark.sql import functions as F

from effectlab.llm import mixing, quality_rules, url_filter


def _prose(rng, n):
    return " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(3, 8))) for _ in range(n)) + "."


def test_measures():
    names = list(quality_rules.MEASURES)
    got = dict(zip(names, quality_rules.measure("a b c # a b c\n\n é é\n é é\nX|")))
    assert got == {"n_words": 12, "word_chars": 13, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 10, "n_lines": 4,
                   "n_marks": 2, "n_capitals": 1, "n_small_letters": 6, "n_doubled_words": 3, "n_distinct_words": 6}
    assert not any(quality_rules.measure(""))


def test_votes_separate_junk(spark):
    rng = random.Random(0)
    good = [(i, _prose(rng, rng.randint(20, 300))) for i in range(120)]
    junk = [(1000 + i, " ".join(w + "###" for w in _prose(rng, 100).split())) for i in range(12)]
    junk += [(2000 + i, " ".join([_prose(rng, 1)] * 150)) for i in range(12)]
    rows = [(i, t, "kept") for i, t in good + junk] + [(3000, None, None), (3001, "", "x"), (5, good[5][1], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([i for i, _ in good] + [5])
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_vote_model_recovers_accuracies():
    rng = np.random.default_rng(0)
    truth = rng.random(20_000) < 0.8
    votes = np.where(rng.random((20_000, 4)) < 0.85, truth[:, None], ~truth[:, None]) * 2 - 1
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    share, rates = quality_rules.fit_votes(patterns, counts.astype(float))
    assert abs(share - 0.8) < 0.03 and np.abs(rates[1, :, 2] - 0.85).max() < 0.03


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(0, 200)), rng.choice(["a", "b", "é", None]), 1) for i in range(2000)]
    rows += [(5000, None, "empty", 1), (5001, "w " * 3000, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mixing.with_copies(docs, (5, 2, 1)).toPandas()
    again = mixing.with_copies(docs.repartition(7), (5, 2, 1)).toPandas()
    assert dict(zip(got.doc_id, got.copies)) == dict(zip(again.doc_id, again.copies))
    per = got.assign(taken=got["size"] * got.copies).groupby("source", dropna=False).agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(per.target.sum() - 1.5 * per["size"].sum()) < 1e-3
    assert (per.target <= 2 * per["size"] + 1e-6).all() and got.copies.max() <= 2
    assert ((per.taken - per.target).abs() <= 0.02 * per.target + 1).all()
    mixed = mixing.mix_sources(docs, (5, 2, 1))
    assert mixed.columns == docs.columns and mixed.count() == got.copies.sum()
    assert mixing.mix_sources(docs.limit(0), (5, 2, 1)).count() == 0


def test_urls(spark):
    rules = (url_filter.Rule("net/", True), url_filter.Rule("example.net/en/", False))
    urls = {1: None, 2: "", 3: "HTTP://WWW.Example.NET/en/x?y=/z#q", 4: "http://a.net/de", 5: "no scheme", 6: "x://notexample.net/en/",
            7: "http://host.org?q=/p", 8: "http://a.net/de", 9: "http://xnet/y", 10: "http://long.net/" + "a1" * 5000}
    pages = spark.createDataFrame(list(urls.items()), "page_id int, url string").selectExpr("*", "'x' as host", "1 as label")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(got) == len(urls) and {r.verdict for r in got.values()} <= {"allow", "block"}
    assert (got[3].host, got[3].path, got[3].rule, got[3].verdict) == ("www.example.net", "/en/x", "example.net/en/", "allow")
    assert (got[4].rule, got[4].verdict, got[6].rule) == ("net/", "block", "net/")
    assert (got[7].host, got[7].path, got[7].rule, got[9].rule) == ("host.org", "", None, None)
    assert all(got[i].host == got[i].path == "" for i in (1, 2, 5))
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_trees_learn_from_ruled_urls(spark):
    rng = random.Random(3)  # made-up addresses: blocked hosts have long numbers in their paths
    rows = []
    for i in range(1200):
        bad = rng.random() < 0.5
        host = ("bad" if bad else "good") if i < 800 else "other"
        rows.append((i, f"http://{host}.org/{rng.getrandbits(90) if bad else _prose(rng, 1)}", bad))
    pages = spark.createDataFrame(rows, "page_id int, url string, bad boolean")
    rules = (url_filter.Rule("bad.org/", True), url_filter.Rule("good.org/", False))
    got = url_filter.judge_urls(pages, rules).filter("rule is null").collect()
    assert len(got) == 400 and sum((r.verdict == "block") == r.bad for r in got) >= 380


def test_rare_suffixes_keep_their_statistics_in_large_tables(spark):
    rng = random.Random(4)  # made-up addresses that differ in their suffix only
    sizes = {"aa": 400, "bb": 600, "cc": 800, "dd": 1000, "ee": 20, "ff": 20}
    urls = [f"http://ruled.{s}/{_prose(rng, 1)}{i}" for s, n in sizes.items() for i in range(n)]
    urls += [f"http://other.{s}/{_prose(rng, 1)}{i}" for s in ("ee", "ff") for i in range(20)]
    rules = tuple(url_filter.Rule(f"ruled.{s}/", s in ("bb", "dd", "ff")) for s in sizes)
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules, max_rows=300)
    verdicts = {(r.host, r.verdict) for r in got.filter("rule is null").collect()}
    assert verdicts == {("other.ee", "allow"), ("other.ff", "block")}


def test_verdicts_on_hosts_that_were_not_trained_on(spark, sf_large):
    """URLs that a rule covers, of hosts left out of training, mostly get the rule's verdict from the trees."""
    pages = spark.read.parquet(f"{sf_large}/pages.parquet").select("page_id", "url")
    host, _ = url_filter.host_and_path(F.col("url"))
    unseen = F.pmod(F.xxhash64(host), F.lit(4)) == 0
    rules = (url_filter.Rule("net/", blocks=True), url_filter.Rule("example.com/de/", blocks=True), url_filter.Rule("org/fr/", blocks=False))
    truth = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).filter("rule is not null").collect()}
    # A host that no rule can know: a mark before its name takes it out of the rules' reach, not out of its suffix.
    hidden = pages.withColumn("url", F.when(unseen, F.regexp_replace("url", r"(example)\.", "$1x.")).otherwise(F.col("url")))
    short = tuple(url_filter.Rule(r.place.replace("net/", "example.net/").replace("org/", "example.org/"), r.blocks) for r in rules)
    got = url_filter.judge_urls(hidden, short).filter(F.col("url").contains("examplex.")).collect()
    judged = [(truth[r.page_id], r.verdict) for r in got if r.page_id in truth]
    assert all(r.rule is None for r in got) and len(judged) > 100
    assert sum(a == b for a, b in judged) >= 0.9 * len(judged)
