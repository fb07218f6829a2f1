"""Corpus operators against brute force, on small rows with nulls, repeated rows and clashing columns."""

import hashlib
import math
import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import (decontamination, quality_classifier, quality_rules, simhash_dedup, source_mix,
                           substring_dedup, suffix_dedup, token_counts, toxicity, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, key string, id string, spans string"


def passage(start: int, words: int) -> str:
    return " ".join(f"w{i * i % 997}" for i in range(start, start + words))


ROWS = [
    (0, passage(0, 60)), (1, "new start " + passage(0, 60)), (2, passage(0, 60)), (2, passage(0, 60)), (2, "other text, same id"),
    (3, None), (4, ""), (5, " \t\n "), (6, passage(200, 40) + "\n" + passage(200, 40)), (None, passage(10, 30)), (7, "é" * 150 + "é" * 150),
    (8, "a b a b a b a b\na b a b a b a b\n\n# $ %"), (9, passage(300, 400)), (10, passage(300, 399) + " changed"), (11, "<|endoftext|> x  y"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "s1" if i and i % 2 else None, "k", "i", "s") for i, t in ROWS], SCHEMA)


def order(doc_id):
    return (doc_id is None, doc_id or 0)


def without_repeats(window: int, split, joined, same_text: bool):
    """Expected (doc_id, size, removed, digest) of each row, comparing all windows with all."""
    texts = [(order(i), t or "", split((t or "").encode())) for i, t in ROWS]
    result = []
    for (i, _), (mine, text, units) in zip(ROWS, texts):
        gone = [False] * len(units)
        for at in range(len(units) - window + 1):
            for other, other_text, others in texts:
                last = at if other == mine else len(others)
                if other < mine or same_text and other == mine and other_text == text:
                    if any(others[j:j + window] == units[at:at + window] for j in range(min(last, len(others) - window + 1))):
                        gone[at:at + window] = [True] * window
                        break
        result.append((i, len(units), sum(gone), hashlib.sha256(joined([u for u, g in zip(units, gone) if not g])).hexdigest()))
    return sorted(result, key=str)


def test_byte_repeats_match_brute_force(docs):
    rows = suffix_dedup.without_repeats(docs).collect()
    got = sorted(((r.doc_id, r.n_bytes, r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in rows), key=str)
    assert got == without_repeats(suffix_dedup.LENGTH, lambda b: b, bytes, True)


def test_word_repeats_match_brute_force(docs):
    rows = substring_dedup.without_repeated_passages(docs).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in rows), key=str)
    assert got == without_repeats(substring_dedup.WINDOW, lambda b: b.split(), b" ".join, False)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 6, 7, 30, 400])
def test_suffix_ranks(size):
    text = np.random.default_rng(size).integers(1, 3, size)
    ranks = suffix_dedup.suffix_ranks(text)
    assert np.argsort(ranks).tolist() == sorted(range(size), key=lambda i: text[i:].tolist())


def test_token_counts_match_the_library(docs):
    from tokenizers import Tokenizer

    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(str(path))
    expected = sorted(((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in ROWS), key=str)
    got = token_counts.token_counts(docs, path.read_text(encoding="utf-8")).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_tokens) for r in got), key=str) == expected


def test_fingerprint_planes_find_all_near_ones():
    random = np.random.default_rng(3)
    prints = random.integers(0, 1 << 63, 300).astype(np.uint64)
    prints[1::3] = prints[::3] ^ np.uint64(0b1011)
    near = simhash_dedup.within_radius(simhash_dedup.bit_planes(prints), prints, 3, len(prints))
    assert (near == (np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)).all()


def test_near_duplicates_keep_one_of_each_group(docs):
    found = simhash_dedup.near_duplicates(docs)
    assert found.count() == len(ROWS)
    component = {(r.doc_id, r.text_key): r.component_id for r in found.collect()}
    assert {c for (i, _), c in component.items() if i in (3, 4, 5)} == {3}
    kept = simhash_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(component.values()))


def test_unlike_texts_with_null_or_equal_ids_all_stay(spark):
    unlike = [passage(start, 40) for start in range(0, 300, 50)]
    ids = [None, None, None, 7, 7, 8]
    rows = [*zip(ids, unlike), (None, unlike[0]), (9, unlike[1]), (7, unlike[3])]
    kept = simhash_dedup.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(9 if text == unlike[1] else i, text) for i, text in zip(ids, unlike)]
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(expected, key=str)


def test_quality_counts_match_brute_force(docs):
    def counts(text):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        again = {w for w, n in Counter(windows).items() if n > 1}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len({i + j for i, w in enumerate(windows) if w in again for j in range(3)}))
    got = quality_rules.judge_quality(docs).collect()
    assert sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got), key=str) == \
        sorted(((i, *counts(t)) for i, t in ROWS), key=str)


def test_distances_match_brute_force(spark):
    texts = [passage(5 * i, 60 + 30 * i) + " And 12 | more," for i in range(6)] + [passage(0, 3000) + " x" * 100]

    def shares(counts):
        total = sum(counts.values())
        return {k: n / total for k, n in counts.items()}

    def kinds(text):
        return shares(Counter("space" if c in " \t\n" else "symbol" if c in "#*$%&|<>" else "digit" if c.isdigit() else
                              "upper" if c.isupper() else "lower" if c.islower() else "other" for c in text))

    def mean(histograms):
        return {k: sum(h.get(k, 0) for h in histograms) / len(histograms) for k in {k for h in histograms for k in h}}

    def distance(p, q):
        def side(a, b):
            return sum(x * math.log2(2 * x / (x + b.get(k, 0))) for k, x in a.items() if x > 0)
        return math.sqrt(max(0.0, (side(p, q) + side(q, p)) / 2))

    def folded(histogram, common):
        held = {w: histogram.get(w, 0) for w in common}
        return held | {"all other words": max(0.0, 1 - sum(held.values()))}

    by_kind, by_word = [kinds(t) for t in texts], [shares(Counter(WORD.findall(t))) for t in texts]
    typical = mean(by_word)
    common = {w for w, share in typical.items() if share >= 1 / 200}
    got = quality_rules.judge_quality(spark.createDataFrame([(i, t, "fo") for i, t in enumerate(texts)], "doc_id long, text string, lang string"))
    for row in got.collect():
        assert row.class_distance == pytest.approx(distance(mean(by_kind), by_kind[row.doc_id]), abs=1e-5)
        assert row.word_distance == pytest.approx(distance(folded(typical, common), folded(by_word[row.doc_id], common)), abs=1e-5)


def test_small_languages_are_judged_by_their_own_reference(spark):
    table = " ".join(f"{i} | {i * 7}" for i in range(100))
    small = spark.createDataFrame([*((i, passage(50 * i, 400), "fo") for i in range(60)), (60, table, "fo")], "doc_id long, text string, lang string")
    large = spark.range(100, 400).selectExpr("id AS doc_id", "repeat('many words ', 5000) AS text", "'en' AS lang")
    alone, among_others = ({r.doc_id: (r.kept, r.class_distance) for r in quality_rules.judge_quality(docs).where("doc_id < 100").collect()}
                           for docs in (small, small.union(large)))
    assert {i for i, (kept, _) in among_others.items() if not kept} == {60}
    assert among_others == alone


def test_benchmark_passages_are_found_with_replaced_words(spark, docs):
    item = [f"b{i}" for i in range(30)]
    replaced = [*item[:4], "other", *item[5:9], "words", *item[10:]]
    more = spark.createDataFrame([(20, "x " + " ".join(item)), (21, " ".join(replaced[:14])), (22, " ".join(item[:9]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    everything = docs.select("doc_id", "text").union(more)
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(everything, benchmark).collect()} == {(20, 1), (21, 1)}
    assert decontamination.without_overlaps(everything, benchmark).count() == len(ROWS) + 1


def longest_match(text, item):
    """Most equal words of a window at any place, as the operator defines overlaps; 0 for none."""
    a, b = WORD.findall((text or "").lower()), WORD.findall((item or "").lower())
    if len(b) < decontamination.WINDOW:
        places = [a] if len(b) < 5 else [a[i:i + len(b)] for i in range(len(a))]
        return len(b) if b and b in places else 0
    best = 0
    for shift in range(-len(b), len(a)):
        equal = [0 <= shift + i < len(a) and a[shift + i] == w for i, w in enumerate(b)]
        best = max([best, *(sum(equal[i:i + 13]) for i in range(len(b)))])
    return best if best >= 11 else 0


@pytest.mark.parametrize("seeds", [decontamination.SEEDS_AT_A_TIME, 40])
def test_overlaps_match_brute_force(spark, docs, monkeypatch, seeds):
    """Items of every length, whole and with words replaced, in one pass and in several."""
    monkeypatch.setattr(decontamination, "SEEDS_AT_A_TIME", seeds)
    items = [(n, passage(1000 + 50 * n, n)) for n in (1, 2, 4, 5, 8, 11, 12, 13, 14, 20, 40)] + [(50, None), (51, ""), (8, passage(10, 20))]
    texts = {1000: " ".join(t for _, t in items[:11]), 1001: items[1][1]}
    for n, t in items[:11]:
        for gap in (1, 2, 3):
            w = t.split()
            w[::max(1, len(w) // gap)] = ["replaced"] * len(w[::max(1, len(w) // gap)])
            texts[10 * n + gap + 2000] = "before it " + " ".join(w) + " after it"
    everything = docs.select("doc_id", "text").unionAll(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    got = {(r.doc_id, r.text_key, r.item_id): r.equal_words for r in decontamination.benchmark_overlaps(
        everything, spark.createDataFrame(items, "item_id long, text string")).collect()}
    expected = {(i, n): longest_match(t, item) for i, t in [*ROWS, *texts.items()] for n, item in items if longest_match(t, item)}
    assert {(i, n) for i, _, n in got} == set(expected) and (1000, 8) in expected and (1001, 2) in expected
    assert all(expected[i, n] <= words for (i, _, n), words in got.items() if n != 8)


def test_mix_reaches_its_targets(spark):
    docs = spark.createDataFrame([(i, passage(i, 1 + i % 40), s) for i in range(600) for s in ("a", "b", "c", None)], "doc_id long, text string, source string")
    rows = source_mix.mix_sources(docs, source_mix.F.size(source_mix.words(docs.text)), source_mix.quality_weight(docs.text)).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 2 * r["size"]
    assert all(abs(taken[s] - t) < 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert target["a"] > target["b"] > target["c"]


def test_url_rules_and_reputation(spark):
    pages = spark.createDataFrame([(1, "https://www.Example.org/en/12?q"), (2, "http://a.org/en/3"), (3, None), (4, "no url"),
                                   (5, "http://bad.net/x"), (6, "http://good.net/x"), (7, "http://notexample.com/de/1")], "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.net", 0)] * 60 + [("good.net", 1)] * 60 + [(None, 1)], "host string, outcome int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.url_verdicts(pages, outcomes).collect()}
    assert got == {1: ("www.example.org", "/en/12", "example.org/en/1", "block"), 2: ("a.org", "/en/3", "org/", "allow"),
                   3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("bad.net", "/x", None, "block"),
                   6: ("good.net", "/x", None, "allow"), 7: ("notexample.com", "/de/1", "com/de/", "block")}


def test_hosts_without_labelled_pages_take_the_share_of_their_domain(spark):
    pages = spark.createDataFrame([(1, "http://new.bad.net/x"), (2, "http://new.good.net/x"), (3, "http://other.net/x"), (4, "http://a.xyz/x"), (5, None)],
                                  "page_id long, url string")
    outcomes = spark.createDataFrame([(f"h{i}.{domain}", good) for i in range(20) for domain, good in (("bad.net", 0), ("good.net", 1), ("fine.com", 1))
                                      for _ in range(20)], "host string, outcome int")
    got = {r.page_id: r for r in url_filter.url_verdicts(pages, outcomes, rules=()).collect()}
    assert {i: r.verdict for i, r in got.items()} == {1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow"}
    assert got[1].good_share < got[3].good_share < got[4].good_share < got[2].good_share
    assert got[4].good_share == pytest.approx(2 / 3)
    assert got[5].good_share is None


@pytest.mark.parametrize("query, fold, share", [(quality_classifier.document_quality_scores, "quality", 0.97), (toxicity.document_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, data_root, query, fold, share):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = query(spark, folder).where("held_out").join(labels, "doc_id")
    right = held.where(held.predicted == held[fold]).count()
    assert right >= (share - 0.05) * held.count()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert suffix_dedup.without_repeats(none).count() == 0
    assert simhash_dedup.near_duplicates(none).count() == 0
    assert quality_rules.judge_quality(none).count() == 0


def test_owners_below_a_shared_suffix_have_their_own_reputation(spark):
    outcomes = spark.createDataFrame([("a.bad.co.uk", 0)] * 80 + [("a.good.co.uk", 1)] * 80 + [("x.com", 1)] * 20, "host string, outcome int")
    seen = spark.createDataFrame([("b.bad.co.uk",), ("b.good.co.uk",)], "host string")
    share = {r.host: r.good_share for r in url_filter.host_reputation(outcomes, seen).collect()}
    assert share["b.bad.co.uk"] < 0.3 < 0.7 < share["b.good.co.uk"]


def test_quality_without_labelled_rows_is_undecided(spark, docs):
    model = quality_classifier.fit([], np.zeros(0))
    assert {r.score for r in quality_classifier.score_quality(docs, model).collect()} == {0.5}


@pytest.mark.parametrize("stage", [
    simhash_dedup.without_near_duplicates, suffix_dedup.with_repeats_removed, source_mix.mixed_documents,
    lambda d: decontamination.without_overlaps(d, d.selectExpr("doc_id AS item_id", "text").where("doc_id = 9"))])
def test_stages_keep_any_other_columns(spark, docs, stage):
    """Also columns named like those that the operators use inside; empty tables stay empty."""
    names = ["_id", "_key", "_text", "text_key", "row", "docs", "found", "kept", "size", "of", "print", "root"]
    more = docs.select("doc_id", "text", "source", *(F.col("doc_id").alias(n) for n in names))
    rows = stage(more).collect()
    assert rows and all(r[n] == r["doc_id"] for r in rows for n in names)
    assert set(more.columns) <= set(rows[0].asDict())
    assert stage(more.limit(0)).count() == 0


def test_equal_rows_share_their_part_of_the_mix(spark):
    docs = spark.createDataFrame([(1, passage(0, 50), "a")] * 40 + [(i, passage(i, 50), "b") for i in range(2, 42)], "doc_id long, text string, source string")
    rows = source_mix.mixed_documents(docs).groupBy("source").agg(F.sum("taken").alias("taken")).collect()
    target = {r.source: r.target for r in source_mix.source_targets(docs.groupBy("source").agg((F.count("*") * 50).alias("source_size"))).collect()}
    assert all(target[r.source] - 40 <= r.taken <= target[r.source] for r in rows) and len(rows) == 2
