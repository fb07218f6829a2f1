"""The filter audit against all orders applied one by one."""

import itertools
import re
from collections import defaultdict

import pytest

from shelfcast.llm import filter_audit

DOCS = "doc_id long, text string, lang string, part string, mask string, id string, key string"
LABELS = "doc_id long, quality int, toxic int, text string"
#: Texts that fail none or several of the conditions, made up for the test.
PLAIN = " ".join(f"w{i}" for i in range(120))
TEXTS = [PLAIN, PLAIN, PLAIN + " x", "a b", "a b", "A B C", "# $ a a a", None, "", "", PLAIN.upper(), PLAIN.upper() + " #", "a " * 150,
         "a " * 150, "\x00 é è " * 200, PLAIN + " & " + PLAIN, " \t\n ", PLAIN + " y" * 30_000]


def rows():
    ids = list(range(len(TEXTS)))
    out = [(i, t, ("en", None, "")[i % 3], "p", "m", "i", "k") for i, t in zip(ids, TEXTS)]
    return out + out[3:5] + [(None, PLAIN, "de", "p", "m", "i", "k"), (None, "only here", "de", "p", "m", "i", "k")] * 2 + [(0, "a b", "de", "p", "m", "i", "k")]


def expected(docs, labels):
    def order(i):
        return (i is None, i or 0)
    least = {}
    for i, t, *_ in docs:
        least[t or ""] = min(least.get(t or "", (True, 1)), order(i))
    failing = []
    for i, t, lang, *_ in docs:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
                 "D": bool(re.search("[#$%&*|]", t)), "E": order(i) > least[t]}
        failing.append((lang or "", {f for f, bad in tests.items() if bad}, *labels.get(i, (0, 0))))
    result, removed_by = {}, defaultdict(int)
    for part in {f[0] for f in failing}:
        for filters in itertools.permutations("ABCDE"):
            left = [f for f in failing if f[0] == part]
            for step, name in enumerate(filters, 1):
                out = [f for f in left if name in f[1]]
                bad = [f for f in failing if f[0] == part and name in f[1]]
                left = [f for f in left if name not in f[1]]
                removed_by[part, name] += len(out)
                result[part, "".join(filters), step] = [len(left), len(out), len(bad) - len(out), sum(len(f[1]) == 1 for f in bad),
                                                        sum(f[2] for f in out), sum(f[3] for f in out)]
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


@pytest.mark.parametrize("counters", [1, filter_audit.MOST_COUNTERS])
def test_matches_every_order_applied(spark, counters):
    """Also with too few counters, when hardly any text is cleared."""
    labels = {i: (int(i % 2 == 0), int(i % 5 == 0)) for i in range(0, len(TEXTS), 2)}
    docs = spark.createDataFrame(rows(), DOCS)
    marked = spark.createDataFrame([(i, q, t, "x") for i, (q, t) in labels.items()] + [(1, None, None, "x"), (None, 1, 1, "x")], LABELS)
    got = filter_audit.filter_interactions(docs, marked, counters).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected(rows(), labels)
    assert len(got) == 600 * 3


def test_no_text_that_occurs_twice_is_cleared(spark):
    keys = spark.range(5000).selectExpr("id % 4000 * 1234567891011 AS key").repartition(7)
    cleared = keys.where(~filter_audit.possible_repeat(keys, 5000)("key"))
    assert cleared.where("key < 1000 * 1234567891011").count() == 0
    assert cleared.count() > 2900


def test_without_documents(spark):
    assert filter_audit.filter_interactions(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
