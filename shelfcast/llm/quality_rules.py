"""Quality rules: repetition and length, then divergence from the text's language.

Two histograms of a document are held against those of its language: how its
characters fall into classes, and how often it uses the language's most common
words.  Tables, shouting, markup and word salads stand out by a large
Jensen-Shannon distance.  All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_table, stored, words

SYMBOLS = "[#*$%&|<>]+"
WHITE = " \t\n\x0b\x0c\r"
LEAST_WORDS = 50
#: Most words in repeated three-word windows, in hundredths.
MOST_REPEATED = 50
#: A word is common if it makes up this share of its language's mean text, so a language has 200 of them at most.
COMMON_SHARE = 1 / 200
#: Shares are summed as whole numbers of this part, so that their order doesn't matter.
PART = 100_000_000
#: Largest Jensen-Shannon distances (0 to 1) of a kept text.
MOST_CLASS_DISTANCE = 0.26
MOST_WORD_DISTANCE = 0.25
#: Shorter texts show too few words for the second distance.
LEAST_WORDS_FOR_HISTOGRAM = 60


def _removed(text: Column, pattern: str) -> Column:
    """Characters of a text that match."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def with_words_and_classes(docs: DataFrame) -> DataFrame:
    """Adds each text's words (``own``), their characters and the character classes; null texts count as empty.

    The classes are lower-case letters, upper-case letters, digits, symbols,
    white space and others.  Most characters are lower-case letters or white
    space; only the rest is searched for the other classes.
    """
    text = F.col("text")
    split = docs.withColumn("text", F.coalesce(text, F.lit(""))).withColumn("own", words(text))
    counted = (split.withColumn("rest", F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", ""))
               .withColumn("word_chars", F.length(F.array_join("own", "")).cast("long")))
    rest = F.col("rest")
    upper, digits, symbols = (_removed(rest, p) for p in (r"\p{Lu}+", r"\p{N}+", SYMBOLS))
    sized = counted.withColumns({"upper": upper, "digits": digits, "n_symbols": symbols.cast("long")})
    others = F.length(rest) - F.col("upper") - F.col("digits") - F.col("n_symbols")
    classes = F.array(*(c.cast("double") for c in (
        F.col("word_chars") - F.length(rest), F.col("upper"), F.col("digits"), F.col("n_symbols"),
        F.length(text) - F.col("word_chars"), others)))
    return sized.withColumn("classes", classes).drop("rest", "upper", "digits")


def text_features(docs: DataFrame) -> DataFrame:
    """The counts that the base rules use, with the words and the character classes of each text.

    ``docs`` needs doc_id, text and lang.  Windows of three words are compared
    by hash: sorted by hash, a window that occurs again lies beside its equal.
    Each step is a projection of its own, so that no array is computed again
    for every element.
    """
    split = with_words_and_classes(docs.select("doc_id", "lang", "text")).withColumn("n", F.size("own"))
    windows = F.transform(F.when(F.col("n") > 2, F.sequence(F.lit(0), F.col("n") - 3)).otherwise(F.array().cast("array<int>")),
                          lambda i: F.xxhash64(F.get("own", i), F.get("own", i + 1), F.get("own", i + 2)))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.trim(line, F.lit(WHITE))) > 0)
    counted = split.select("doc_id", "lang", F.col("n").cast("long").alias("n_words"), "word_chars", "n_symbols",
                           lines.alias("lines"), windows.alias("windows"), "own", "classes")
    again = F.size(F.array_distinct("windows")) < F.size("windows")
    by_hash = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    hashed = counted.withColumn("by_hash", F.when(again, by_hash).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")))
    beside = F.filter("by_hash", lambda x, j: F.coalesce(x["h"] == F.get("by_hash", j - 1)["h"], F.lit(False))
                      | F.coalesce(x["h"] == F.get("by_hash", j + 1)["h"], F.lit(False)))
    placed = hashed.withColumn("places", F.sort_array(F.transform(beside, lambda x: x["i"])))
    covered = F.aggregate("places", F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("n")),
                          lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
                          lambda a: a["n"])
    return placed.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"), "own", "classes")


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _part(share: Column) -> Column:
    return F.round(share * PART).cast("long")


def language_references(docs: DataFrame) -> DataFrame:
    """Character classes and common words of the mean text of each language, over all documents.

    Returns lang, class_shares and word_shares (word to share).  Every text long
    enough for the base rules counts alike, whatever its length, so a single long
    text doesn't sway a small language.  Each language is counted by itself, so no
    other one changes its reference.
    """
    known = docs.where(F.col("lang").isNotNull()).select("lang", "text")
    long_enough = F.size("own") >= LEAST_WORDS
    chars = _total(F.col("classes"))
    sums = (with_words_and_classes(known).where(long_enough).groupBy("lang")
            .agg(F.count(F.lit(1)).alias("texts"), *(F.sum(_part(F.get("classes", F.lit(i)) / chars)).alias(f"c{i}") for i in range(6))))
    kept = stored(sums, "language-sums")
    split = known.select("lang", words(F.col("text")).alias("own")).where(long_enough)
    used = (split.select("lang", _part(1 / F.size("own")).alias("part"), F.explode("own").alias("word"))
            .groupBy("lang", "word").agg(F.sum("part").alias("parts")))
    share = F.col("parts") / (F.col("texts") * PART)
    common = (used.join(kept.select("lang", "texts"), "lang").where(share >= COMMON_SHARE)
              .groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("word", share))).alias("word_shares")))
    return stored(kept.join(common, "lang", "left").select(
        "lang", F.array(*(F.col(f"c{i}") / (F.col("texts") * PART) for i in range(6))).alias("class_shares"),
        F.coalesce("word_shares", F.create_map().cast("map<string,double>")).alias("word_shares")), "language-references")


def _divergence(p: Column, q: Column) -> Column:
    """One bin's part of the Jensen-Shannon divergence in bits; an empty side adds nothing."""
    def side(x: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(F.lit(0.0))
    return (side(p) + side(q)) / 2


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def judge_quality(docs: DataFrame, most_class_distance: float = MOST_CLASS_DISTANCE,
                  most_word_distance: float = MOST_WORD_DISTANCE) -> DataFrame:
    """Base counts, distances from the language and the verdict, one row per document.

    ``docs`` needs doc_id, text and lang; repeated rows are judged each.  A
    text fails if it is short, mostly repeats itself, or lies too far from its
    language.  Without a language the distances are null and only the base rules count.
    """
    references = language_references(docs)
    own = text_features(docs).join(references, "lang", "left")
    found = own.withColumn("found", F.filter("own", lambda w: F.map_contains_key("word_shares", w)))
    shares = F.transform(
        F.array_distinct("found"),
        lambda w: F.struct(F.element_at("word_shares", w).alias("p"),
                           ((F.size("found") - F.size(F.array_remove("found", w))) / F.col("n_words")).alias("q")))
    measured = found.withColumn("shares", shares)
    # Common words that the text lacks add half their share; all other words are one more bin.
    all_p = _total(F.map_values("word_shares"))
    used_p = _total(F.transform("shares", lambda s: s["p"]))
    used_q = _total(F.transform("shares", lambda s: s["q"]))
    word_part = ((all_p - used_p) / 2 + _total(F.transform("shares", lambda s: _divergence(s["p"], s["q"])))
                 + _divergence(F.greatest(F.lit(0.0), 1 - all_p), F.greatest(F.lit(0.0), 1 - used_q)))
    chars = _total(F.col("classes"))
    class_part = _total(F.zip_with("class_shares", "classes", lambda p, c: _divergence(p, F.coalesce(F.try_divide(c, chars), F.lit(0.0)))))
    judged = measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed().alias("base_failed"),
        F.sqrt(F.greatest(F.lit(0.0), class_part)).alias("class_distance"),
        F.when(F.col("n_words") >= LEAST_WORDS_FOR_HISTOGRAM, F.sqrt(F.greatest(F.lit(0.0), word_part))).alias("word_distance"))
    near = (F.coalesce(F.col("class_distance") <= most_class_distance, F.lit(True))
            & F.coalesce(F.col("word_distance") <= most_word_distance, F.lit(True)))
    return judged.withColumn("kept", ~F.col("base_failed") & near)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdicts for all documents."""
    return judge_quality(read_table(spark, data_dir, "documents"))
