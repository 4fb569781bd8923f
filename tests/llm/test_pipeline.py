"""Stages of the corpus pipeline on documents whose ids are null or repeated."""

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def made_up_text(rng: random.Random, words: int = 40) -> str:
    return " ".join(f"w{rng.choice('abcdefgh')}{rng.randrange(10**5)}" for _ in range(words))


def test_mix_takes_each_row_by_itself(spark):
    rng = random.Random(7)
    same = made_up_text(rng)
    rows = [(1, same, "a")] * 5 + [(None, made_up_text(rng), "a") for _ in range(5)] + [(i, made_up_text(rng), "b") for i in range(2, 12)]
    # with two sources of one size and weights of 3 to 1, the first is taken twice and the second once
    mix = corpus_pipeline.mix_by_source(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert Counter((r.doc_id, r.text, r.source) for r in mix) == Counter(rows)
    assert {(r.source, r.copies) for r in mix} == {("a", 2), ("b", 1)}


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    rng = random.Random(8)
    x, y, z, w = (made_up_text(rng) for _ in range(4))
    rows = [(1, x, "a"), (1, x, "a"), (2, x, "a"), (2, y, "a"), (None, y, "b"), (None, z, "a"), (None, z, "a"), (None, w, "a")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, x, "a"), (2, y, "a"), (None, z, "a"), (None, w, "a")])


def test_only_rows_with_a_benchmark_passage_go(spark, tmp_path):
    rng = random.Random(9)
    item, x, y = (made_up_text(rng) for _ in range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"{x} {item}", "a"), (1, x, "a"), (None, item, "a"), (None, y, "a"), (3, y, "b")]
    kept = corpus_pipeline.drop_benchmark_passages(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, x, "a"), (None, y, "a"), (3, y, "b")])


def test_all_stages_keep_the_columns_of_documents(spark, tmp_path):
    rng = random.Random(10)
    item, passage = made_up_text(rng), "\n".join(made_up_text(rng, 12) for _ in range(4))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [made_up_text(rng) for _ in range(30)]
    texts[3] = texts[2]  # a copy
    texts[4] += " " + item  # holds a benchmark item
    texts[5], texts[6] = f"{texts[5]}\n{passage}", f"{texts[6]}\n{passage}"  # share a passage
    texts[7], texts[8] = None, "12345 ... 67"  # in no language
    names = ["score", "removed", "_row", "copies", "key", "range", "version", "lang_pred", "margin", "place", "size"]
    columns = "doc_id long, text string, source string, lang string, n_chars long, " + ", ".join(f"{n} string" for n in names)
    rows = [(i, text, f"s{i % 2}", "en", len(text or ""), *names) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, columns)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    left, gone = docs, [{7, 8}, set(), {3}, {4}]
    for (_, stage), missing in zip(corpus_pipeline.STAGES, gone):
        before = {r.doc_id for r in left.collect()}
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
        assert before - {r.doc_id for r in left.collect()} == missing
        assert all(tuple(r[n] for n in names) == tuple(names) for r in left.collect())
    short = {r.doc_id: r for r in left.collect()}[6]
    assert passage not in short.text and short.n_chars == len(short.text)
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id: r.text for r in left.collect()}
    assert mixed and all(kept[r.doc_id] == r.text and r.copies >= 1 and r.score == "score" for r in mixed)


def test_stages_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, str(tmp_path)).count() == 0
