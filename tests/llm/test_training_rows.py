"""Fill-in-the-middle texts, order-sensitive fingerprints and hard negatives against plain versions."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shareledger.llm import fill_middle, hard_negatives, order_minhash
from tests.llm.corpus import SCHEMA, made_up_rows


@pytest.fixture(scope="module")
def rows():
    # made up: marks in the text, characters beyond 16 bits, line ends, one very long text
    odd = ["x<P>y", "<S>", "a<M", "😀é\r\n b", "<", "ab", " " * 3, "word 😀 " * 300_000]
    return made_up_rows() + [(1000 + i, text, "en", "s1", 0) for i, text in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumns({"n": F.lit("kept"), "output": F.lit(1), "fingerprint": F.lit(2)}).repartition(3)


def plain_fill(doc, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    one, two, three, four = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or three % 100 >= 90 or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if four % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if four % 100 < 20 else "psm", len(prefix), len(middle), output


def test_texts_are_cut_as_by_hand_and_restored(docs, rows):
    cut = fill_middle.fill_in_middle(docs)
    found = cut.withColumn("restored", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    expected = [(doc, *plain_fill(doc, text), text or "") for doc, text, *_ in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def plain_lowest(keys):
    ranked = [sorted(range(len(keys)), key=lambda i: (int(keys[i]) * int(odd) % 2**32, i)) for odd in order_minhash._odd]
    return [sorted(places[: order_minhash.CHOSEN]) for places in ranked]


def test_strings_are_numbered_and_chosen_as_by_hand():
    rng = np.random.default_rng(2)
    hashes, first = rng.integers(0, 9, 60).astype(np.uint64), np.array([0, 25, 25, 60])
    found = order_minhash.numbered(hashes, first)
    seen = {}
    for a, b in zip(first, first[1:]):
        counts = {}
        for i in range(a, b):
            pair = int(hashes[i]), counts.get(int(hashes[i]), 0)
            counts[pair[0]] = pair[1] + 1
            assert seen.setdefault(pair, found[i]) == found[i]
    assert len(set(seen.values())) == len(seen)
    for n in (1, 2, 3, order_minhash._PIECE + 1, 3 * order_minhash._PIECE - 5):
        keys = rng.integers(0, 2**32, n).astype(np.uint32)
        assert order_minhash.lowest(keys).T.tolist() == plain_lowest(keys)


def test_fingerprints_tell_edits_and_order(spark, docs, rows):
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(600)]
    swapped = words[300:] + words[:300]
    shuffled = rng.sample(words, 600)
    texts = {"same": words, "one word": words[:50] + ["new"] + words[51:], "third": words[:400] + ["x%d" % i for i in range(200)],
             "swapped": swapped, "shuffled": shuffled}
    pairs = spark.createDataFrame([(name, " ".join(words), " ".join(other)) for name, other in texts.items()], "name string, a string, b string")
    marked = order_minhash.add_fingerprints(order_minhash.add_fingerprints(pairs, "a", "one"), "b", "other")
    like = {r.name: r.like for r in marked.withColumn("like", order_minhash.likeness(F.col("one"), F.col("other"))).collect()}
    assert like["same"] == 1 and like["same"] > like["one word"] > 0.9
    assert like["one word"] > like["third"] > 0.2 > like["shuffled"]
    assert 0.3 < like["swapped"] < 0.7  # the same strings, half of the pairs in another order

    found = order_minhash.add_fingerprints(docs).collect()
    assert len(found) == len(rows) and found[0].n == "kept"
    by_text = {}
    for row in found:
        assert by_text.setdefault(row.text or "", row.fingerprint) == row.fingerprint
    # a few texts here differ by one line in thousands of characters
    assert len(set(by_text.values())) > 0.95 * len(by_text) and set(by_text[""]) == {"0"}


def test_hard_negatives_match_all_scores(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(900, 6)).astype(np.float32)
    x[300:420] = x[3]  # a very common vector
    labels = np.where(rng.random(900) < 0.4, 0, rng.integers(0, 7, 900))
    labels[20] = 99  # an anchor without positives
    good = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(x, labels))]
    odd = [(1000, None, 1), (1010, [1.0] * 6, None), (1020, [float("nan")] * 6, 1), (1030, [None] * 6, 1), (1040, [], 1),
           (1050, [1.0], 1), (None, [1.0] * 6, 1), good[30], good[31]]
    vectors = spark.createDataFrame(good + odd, "vec_id long, embedding array<float>, label int").withColumn("size", F.lit("x"))
    found = hard_negatives.mine_hard_negatives(vectors, vectors.where("vec_id % 10 = 0")).collect()
    whole = np.floor(256 * x.astype(float)).astype(int)
    expected = []
    for a in range(0, 900, 10):
        scores = whole @ whole[a]
        ranked = np.lexsort((np.arange(900), -scores)).tolist()
        for p in [i for i in ranked if labels[i] == labels[a] and i != a][:5]:
            hard = [i for i in ranked if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            expected += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(hard, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_tree_skips_boxes_and_loses_no_row():
    rng = np.random.default_rng(7)
    x = np.column_stack([rng.integers(0, 3, 20_000), rng.integers(-300, 300, (20_000, 2))]).astype(float)
    tree = hard_negatives.pack(x)
    assert sorted(tree.order.tolist()) == list(range(len(x)))
    rows, ids = x[tree.order], tree.order.copy()
    anchor, scores = np.array([1.0, 200, -90]), x[:, 1:] @ [200, -90]
    for low, high, same in ((-np.inf, np.inf, True), (5000.0, 9000.0, False), (9000.0, 5000.0, False)):
        found = hard_negatives.best_rows(tree, rows, ids, anchor, 5, np.array([low]), np.array([high]), 7, same)[0]
        fits = np.flatnonzero(((x[:, 0] == 1) == same) & (scores >= low) & (scores <= high) & (np.arange(len(x)) != 5))
        assert found == [(scores[i], i) for i in sorted(fits, key=lambda i: (-scores[i], i))[:7]]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert fill_middle.fill_in_middle(none).count() == order_minhash.add_fingerprints(none).count() == 0
    assert hard_negatives.mine_hard_negatives(vectors, vectors).count() == 0
