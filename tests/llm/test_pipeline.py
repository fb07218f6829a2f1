"""The corpus pipeline over a small made-up corpus, stage by stage."""

import numpy as np

import corpus_pipeline

WORDS = [a + b + c for a in ("ba", "mi", "to", "le", "su") for b in ("na", "ri", "lo", "ve", "da") for c in ("", "n", "ra", "to", "s")]


def passage(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


def test_each_stage_takes_effect(spark, tmp_path):
    toxic = {*range(20, 30), *range(100, 160)}
    shared, item = passage(5000, 60), passage(7000, 40)
    texts = {i: passage(100 * i, 90) for i in [*range(40), *range(100, 600)]}
    texts |= {i: texts[i] + " grobnark" for i in toxic}  # a made-up insult, labelled as toxic
    texts |= {40: texts[0], 41: texts[1] + " " + shared, 42: texts[2] + " and " + shared, 43: texts[3] + " " + item, 44: None, 45: ""}
    spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in texts if i < 40 or i >= 100],
                          "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert kept["toxicity"].keys() == texts.keys() - toxic
    assert 0 in kept["near_duplicates"] and 40 not in kept["near_duplicates"]
    assert shared in kept["repeated_strings"][41] and shared[100:] not in kept["repeated_strings"][42]
    assert kept["benchmark"].keys() == kept["repeated_strings"].keys() - {43}
    assert kept["mix"].keys() <= kept["benchmark"].keys() and "taken" in docs.columns
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == kept["mix"].keys()
