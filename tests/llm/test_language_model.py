"""The bigram model against modified Kneser-Ney computed from plain counters."""

import math
from collections import Counter

import numpy as np
import pytest

from shareledger.llm import blocks, language_model
from tests.llm.corpus import SCHEMA, made_up_rows

END = b"\n"


def token_list(text):
    return [*(text or "").encode().lower().split(), END]


def plain_discounts(counts):
    n = Counter(counts)
    y = n[1] / (n[1] + 2 * n[2])
    off = [k - (k + 1) * y * n[k + 1] / n[k] if n[k] else k / 2 for k in (1, 2, 3)]
    return [0, *(min(max(d, 0.05 * k), 0.95 * k) for k, d in enumerate(off, 1))]


def test_scores_match_plain_counts(spark):
    rows = made_up_rows(seed=4, n=400)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    learned = [r for r in rows if r[0] is not None and r[0] % 5]
    words, pairs = Counter(), Counter()
    for row in learned:
        text = token_list(row[1])
        words.update(text)
        pairs.update(zip([END, *text], text))
    before, after = Counter(), Counter()
    for (a, b), n in pairs.items():
        before[b] += 1
        after[a, min(n, 3)] += 1
    off, low = plain_discounts(pairs.values()), plain_discounts(before.values())
    spare = sum(low[min(n, 3)] for n in before.values()) / len(pairs)
    total = sum(words.values())

    def likely(a, b):
        single = (before[b] - low[min(before[b], 3)]) / len(pairs) + spare / (len(words) + 1)
        if not words[a]:
            return single
        n = pairs[a, b]
        return (n - off[min(n, 3)] + sum(off[k] * after[a, k] for k in (1, 2, 3)) * single) / words[a]

    model = language_model.count_model(docs.where("doc_id % 5 > 0"))
    found = {(r.doc_id, r.n_tokens): r for r in language_model.score_documents(docs, model).collect()}
    for doc, text, *_ in rows:
        text = token_list(text)
        row = found[doc, len(text)]
        assert row.train_tokens == total and row.n_known == sum(words[t] > 0 for t in text)
        assert row.score == pytest.approx(sum(math.log10(likely(a, b)) for a, b in zip([END, *text], text)))
        assert row.base_score == pytest.approx(sum(math.log10((words[t] + 0.1) / (total + 0.1 * (len(words) + 1))) for t in text))
    assert sum(likely(b"the", w) for w in words) + likely(b"the", b"unheard") == pytest.approx(1)


def test_empty_model(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = language_model.count_model(docs.limit(0))
    assert [r.n_known for r in language_model.score_documents(docs, model).collect()] == [0, 0]


def test_large_corpora_get_more_shards(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_rows(seed=4, n=200), SCHEMA)
    usual = language_model.count_model(docs)
    monkeypatch.setattr(blocks, "SHARD_BYTES", 5000)
    monkeypatch.setattr(blocks, "MAPPED", 3)
    model = language_model.count_model(docs)
    assert len(model.sizes) > 20 > len(usual.sizes)
    rows, again = ({(r.doc_id, r.n_tokens): r for r in language_model.score_documents(docs, m).collect()} for m in (usual, model))
    assert rows.keys() == again.keys()
    assert all(again[k].score == pytest.approx(rows[k].score) for k in rows)


def test_a_lost_file_is_an_error(spark, tmp_path):
    blocks.save(str(tmp_path), "key-0", np.arange(9, dtype=np.uint64))
    table = blocks.HashTable(str(tmp_path), "key", 1, frozenset([0]))
    with pytest.raises(FileNotFoundError):
        table.get(np.arange(3, dtype=np.uint64), np.arange(3, dtype=np.uint64), missing=0)
