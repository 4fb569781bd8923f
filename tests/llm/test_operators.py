"""Each operator against a plain version on a small made-up corpus, and on empty tables."""

import glob
import hashlib
import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shareledger.llm import decontamination, language_id, line_dedup, mixing, neighbours, quality, simhash
from shareledger.llm import substring_dedup, suffix_dedup
from shareledger.llm.suffix_array import suffix_array
from shareledger.session import checkpoint_root
from tests.llm.corpus import SCHEMA, made_up_rows


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumns({"score": F.lit("kept"), "removed": F.lit(1)}).repartition(3)


def test_suffix_array_sorts_all_suffixes():
    for length in range(9):
        for text in itertools.product(b"ab", repeat=length):
            assert suffix_array(bytes(text)) == sorted(range(length), key=lambda i: text[i:])


def test_earlier_passages_match_a_scan(docs, rows):
    found = {(r.doc_id, r.n_bytes): r for r in suffix_dedup.remove_earlier_passages(docs).collect()}
    seen: dict[bytes, int] = {}
    ranked = sorted(((-1 if r[0] is None else r[0], (r[1] or "").encode()) for r in rows))
    for doc, text in ranked:
        for i in range(len(text) - 49):
            seen.setdefault(text[i : i + 50], doc)
    for doc, text in ranked:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 49):
            if seen[text[i : i + 50]] < doc:
                gone[i : i + 50] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        row = found[None if doc == -1 else doc, len(text)]
        spans = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(text) else 0
        assert (row.n_removed, row.n_spans, row.kept_sha256) == (gone.sum(), spans, hashlib.sha256(kept).hexdigest())


def test_shards_of_passages_have_equal_parts(spark):
    letters = random.Random(5)
    texts = ["".join(letters.choices("abcdefgh ", k=4000)) for _ in range(10)]
    copied = spark.createDataFrame([(k, texts[k % 10]) for k in range(20)], "doc_id long, text string")
    before = set(glob.glob(f"{checkpoint_root(spark)}/suffix-dedup/*"))
    assert suffix_dedup.remove_earlier_passages(copied).agg(F.sum("n_removed")).first()[0] == 40000
    (folder,) = set(glob.glob(f"{checkpoint_root(spark)}/suffix-dedup/*")) - before
    sizes = [len(np.load(f)) for f in glob.glob(f"{folder}/runs/first-[0-9]*.npy")]
    assert len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / 8


def test_contamination_matches_a_scan(spark, docs, rows):
    items = [(1, rows[0][1]), (2, "  Which ;; with"), (2, "which with"), (3, None), (4, "..."), (None, "the and"), (10, rows[0][1][:200])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    low = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = word.findall((text or "").translate(low))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size and item is not None else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    expected = []
    for doc, text, *_ in rows:
        words, hit, by = word.findall((text or "").translate(low)), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    by |= owners
        expected.append((doc, len(words), len(hit), sorted(by)))
    found = [tuple(r) for r in decontamination.find_contamination(docs, benchmark).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_near_duplicates_match_all_pairs(docs, rows):
    prints = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    ids = [r[0] for r in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 4:
            group = [group[i] if g == group[j] else g for g in group]
    least = {g: min(d for d, h in zip(ids, group) if h == g and d is not None) for g in group}
    expected = sorted((str(d), f"{p:016x}", least[g]) for d, p, g in zip(ids, prints, group))
    assert sorted((str(r[0]), r[1], r[2]) for r in simhash.near_duplicates(docs).collect()) == expected


def test_large_group_of_close_fingerprints_is_connected():
    values = np.unique([(1 << a) ^ (1 << b) ^ (1 << c) for a in range(20) for b in range(20) for c in range(20)]).astype(np.uint64)
    a, b = simhash.close_links(np.zeros(len(values), np.int64), values, 4)
    assert (np.bitwise_count(values[a] ^ values[b]) <= 4).all()
    reached = {0}
    links = [*zip(a.tolist(), b.tolist())]
    while more := {y for x, y in links + [(y, x) for x, y in links] if x in reached} - reached:
        reached |= more
    assert len(reached) == len(values) and len(links) < 2 * len(values)


def test_mix_meets_targets(spark, docs, rows):
    mix = mixing.mix_documents(docs).toPandas()
    assert len(mix) == len(rows) and (mix["taken"] <= 2 * mix["size"]).all()
    by = mix.groupby("source", dropna=False).agg({"size": ["sum", "max"], "target": "first", "taken": "sum"})
    by.columns = ["size", "largest", "target", "taken"]
    assert by["target"].sum() == pytest.approx(1.5 * by["size"].sum())
    assert (by["target"] <= 2 * by["size"] + 1e-6).all()
    assert ((by["taken"] - by["target"]).abs() <= by["largest"]).all()
    again = mixing.mix_documents(docs.repartition(7)).toPandas()
    assert mix.groupby("doc_id")["taken"].sum().equals(again.groupby("doc_id")["taken"].sum())


@pytest.mark.parametrize("remove", [line_dedup.remove_repeated_lines, substring_dedup.remove_repeated_units])
def test_repeated_passages_go_and_first_ones_stay(docs, rows, remove):
    found = {(r.doc_id, r.n_chars): r for r in remove(docs).collect()}
    holders = [r for r in rows if r[0] is not None and r[0] % 6 == 0 and r[0] < 120]
    assert not found[0, holders[0][4]].removed and found[0, holders[0][4]].text == holders[0][1]
    assert all(found[r[0], r[4]].removed for r in holders[1:])
    for doc, text, _, _, n in rows:
        row, kept, at = found[doc, n], b"", 0
        for span in row.removed:  # what is left, and the offsets, give the original again
            kept, at = kept + (text.encode())[at : span.start], span.end
        assert row.text == (None if text is None else (kept + text.encode()[at:]).decode()) and row.score == "kept"
    assert not found[8, rows[8][4]].removed  # a repeated row is no repetition of itself


def test_repeats_of_a_few_lines_go_in_full(spark):
    rng = random.Random(3)
    line = lambda words: " ".join(f"w{rng.randrange(10**6)}" for _ in range(words))
    passages = {n: [line(9) for _ in range(n)] for n in range(2, 7)}
    rows, left = [], {}
    for n, passage in passages.items():
        for k in range(6):
            before, after = [line(9) for _ in range(3)], [line(9) for _ in range(3)]
            rows.append((10 * n + k, "\n".join(before + passage + after)))
            left[10 * n + k] = "\n".join(before + (passage if k == 0 else []) + after)
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == left
    assert all([s.units for s in r.removed] == [r.doc_id // 10] * (r.doc_id % 10 > 0) for r in found)


def test_repeated_lines_match_a_scan(spark):
    rng = random.Random(4)
    pool = ["", "a", "b" * 15, "c" * 30, "é" * 20, "d" * 78, "e" * 79, "f" * 200]
    rows = [(i, [rng.choice(pool) for _ in range(rng.randrange(1, 9))]) for i in range(60)]
    seen, expected = set(), {}
    for doc, lines in rows:
        runs = [(i, j) for i in range(len(lines)) for j in range(i + 2, len(lines) + 1)]
        text = {(i, j): "\n".join(lines[i:j]) for i, j in runs}
        gone = set()
        for i, j in runs:
            if len(text[i, j].encode()) + 1 >= line_dedup.LEAST_BYTES:
                if text[i, j] in seen or any(text[a, b] == text[i, j] for a, b in runs if b <= i):
                    gone |= set(range(i, j))
        seen |= set(text.values())
        ended = [line + "\n" for line in lines[:-1]] + lines[-1:]
        expected[doc] = ("".join(line for k, line in enumerate(ended) if k not in gone), len(gone))
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in rows], "doc_id long, text string")
    found = line_dedup.remove_repeated_lines(docs).collect()
    assert {r.doc_id: (r.text, sum(s.units for s in r.removed)) for r in found} == expected


def test_later_copies_with_short_lines_become_empty(spark):
    rng = random.Random(6)
    text = "\n".join(f"{rng.randrange(10**9)} " * rng.choice([0, 1, 2, 12]) for _ in range(80))
    found = line_dedup.remove_repeated_lines(spark.createDataFrame([(i, text) for i in range(3)], "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {0: text, 1: "", 2: ""}


def test_repeated_passages_match_a_scan(spark):
    rng = random.Random(12)
    pool = [" ".join(f"w{rng.randrange(9**6)}" for _ in range(n)) + end for n in (1, 3, 4, 7, 12, 25) for end in (". ", "\n", "! ", "")]
    rows = [(i, "".join(rng.choice(pool) for _ in range(rng.randrange(12)))) for i in range(80)]
    seen, expected = set(), {}
    for doc, text in rows:
        pieces = re.split(r"(?<=\n)|(?<=[.!?] )", text)
        units, held = [], ""
        for k, piece in enumerate(pieces):
            held += piece
            if held and (len(held.split()) >= 5 or k == len(pieces) - 1):
                units.append(held)
                held = ""
        flags = []
        for unit in units:
            flags.append(" ".join(unit.split()) in seen)
            seen.add(" ".join(unit.split()))
        kept = ""
        for gone, run in itertools.groupby(zip(flags, units), key=lambda pair: pair[0]):
            run = "".join(unit for _, unit in run)
            kept += "" if gone and len(run.split()) >= 20 else run
        expected[doc] = kept
    found = substring_dedup.remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == expected
    assert any(r.removed for r in found) and any(r.text and r.removed for r in found)


def test_languages_are_told_apart(docs, rows):
    samples = language_id.language_samples(docs)
    found = language_id.identify_languages(docs, samples).collect()
    assert len(found) == len(rows) and set(samples) == {"en", "fr"}
    long = [r for r in found if r.doc_id is not None and r.doc_id < 120 and r.n_chars > 100]
    assert np.mean([r.lang == r.lang_pred for r in long]) > 0.95
    for row in found:
        if not (row.text or "").strip():
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, True)
        assert 0 <= row.score <= 1


def test_quality_is_learned(spark, docs, rows):
    labels = spark.createDataFrame([(i, int(rows[i][2] == "en")) for i in range(100)] + [(3, None), (9999, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, labels).collect()}
    held = [(scores[i], rows[i][2] == "en") for i in range(100, 120)]
    assert np.mean([s > 0.5 for s, good in held if good]) > np.mean([s > 0.5 for s, good in held if not good])
    assert all(0 <= s <= 1 for s in scores.values())
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_neighbours_match_all_distances(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 8)).astype(np.float32)
    x[40:90] = x[3]  # a very common vector
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0]), (None, [1.0] * 8), (5, x[5].tolist())]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0"), k=10).collect()
    expected = []
    for q in range(0, 300, 10):
        far = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(300), far)).tolist() if i != q][:10]
        expected += [(q, k, i, pytest.approx(far[i])) for k, i in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found) == expected


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert mixing.mix_documents(none).count() == 0
    assert decontamination.find_contamination(none, benchmark).count() == 0
    assert decontamination.find_contamination(docs, benchmark).where("n_hit > 0").count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == substring_dedup.remove_repeated_units(none).count() == 0
    assert suffix_dedup.remove_earlier_passages(none).count() == 0
    assert language_id.language_samples(none) == {}
    assert {r.lang_pred for r in language_id.identify_languages(docs, {}).collect()} == {"und"}
    assert quality.score_quality(none, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, vectors).count() == 0
