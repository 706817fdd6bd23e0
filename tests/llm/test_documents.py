"""Operations on documents, against brute force and on odd rows."""

from __future__ import annotations

import random
import time
import tracemalloc
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterlake.llm import decontamination, line_copies, mixing, near_duplicates, quality, sharding, sketches

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def sentence(rng, n):
    return " ".join(f"w{rng.randrange(4000)}" for _ in range(n))


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near and exact copies, shared passages, empty, null and very long ones."""
    rng = random.Random(5)
    base = [sentence(rng, rng.choice((3, 8, 40, 120))) for _ in range(25)]
    shared = sentence(rng, 60)
    texts = base + [edited(rng, rng.choice(base), rng.randrange(4)) for _ in range(45)]
    texts += [f"{sentence(rng, 12)}\n{shared}\n{sentence(rng, 9)}" for _ in range(8)]
    texts += [None, "", " \n ", "One", base[3], base[3].upper(), sentence(rng, 20_000)]
    return [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    w = (text or "").lower().split()
    return frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()


def test_near_copy_groups_equal_brute_force(docs, rows, empty):
    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = {r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()}
    assert kept == {i for i, g in group.items() if i == g}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_repeated_lines_equal_brute_force(docs, rows, empty):
    seen, want = {}, set()
    for i, text, *_ in rows:
        for k, line in enumerate((text or "").split("\n")):
            s = shingles(line)
            if s and (line in seen or any(5 * len(s & o) >= 4 * len(s | o) for o in seen.values())):
                want.add((i, k))
            if s:
                seen.setdefault(line, s)
    got = line_copies.find_repeated_lines(docs).collect()
    assert Counter((r.doc_id, r.line_no) for r in got) == Counter(want)
    assert all((r.first_doc_id, r.first_line_no) < (r.doc_id, r.line_no) and 0.8 <= r.similarity <= 1 for r in got)
    assert line_copies.drop_repeated_lines(docs).count() == len(rows)
    assert line_copies.find_repeated_lines(empty).count() == 0


def test_lines_with_too_many_tokens_of_their_own_never_meet(spark):
    # 21 common tokens and 5 own ones: 21 of 31 are common, which is too few.
    rows = [(k, k, [*range(21), *range(100 * k, 100 * k + 5)]) for k in range(1, 31)]
    near = [(k, k, [*range(1000, 1020), 100 * k + 50]) for k in (31, 32)]
    places = line_copies.token_places(spark.createDataFrame(rows + near, "key long, first long, tokens array<long>"))
    assert {r.key for r in places.collect()} == set(range(1, 33))
    lists = line_copies.token_lists(places)
    met = line_copies.meetings(lists, lists).select("x.key", "y.key").distinct().collect()
    assert [tuple(r) for r in met] == [(32, 31)]


def test_benchmark_items_are_found_inside_documents(spark, docs, rows, empty):
    rng = random.Random(8)
    item, other = sentence(rng, 40), sentence(rng, 30)
    held = [
        (500, f"{sentence(rng, 50)} {item.upper()}\n{sentence(rng, 50)}", None, None, 0),
        (501, f"{sentence(rng, 5)} {edited(rng, item, 1)} {sentence(rng, 5)}", None, None, 0),
        (502, " ".join(item.split()[:20]), None, None, 0),
    ]
    bench = spark.createDataFrame([(1, item), (1, item), (2, other), (3, None), (4, ""), (None, other)], "item_id long, text string")
    found = decontamination.find_leaks(docs.union(spark.createDataFrame(held, SCHEMA)), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.similarity == 1} == {(500, 1)}
    assert {r.doc_id for r in found} == {500} | {501 for r in found if r.doc_id == 501}
    assert [r.start_word for r in found if r.doc_id == 500] == [50]
    assert decontamination.find_leaks(empty, bench).count() == 0
    assert decontamination.drop_leaks(docs, bench.where("false")).count() == len(rows)


def test_benchmark_items_are_found_with_their_halves_swapped(spark):
    rng = random.Random(4)
    items = [sentence(rng, 80) for _ in range(12)]
    swapped = [" ".join(w[40:] + w[:40]) for w in (t.split() for t in items)]
    held = [(i, f"{sentence(rng, 30)} {t} {sentence(rng, 30)}" if i % 2 else t, None, None, 0) for i, t in enumerate(swapped)]
    found = decontamination.find_leaks(spark.createDataFrame(held, SCHEMA), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.start_word) for r in found} == {(i, i, 30 * (i % 2)) for i in range(12)}


def test_quality_is_learned_and_shrunk(spark, empty):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(400):
        bad = i % 4 == 0
        text = sentence(rng, 60)
        rows.append((i, " ".join(w + "###" for w in text.split()) if bad else text, "en", f"s{i % 5}", 0))
        if i < 300:
            labels.append((i, int(not bad), 0))
    rows += [(900, None, None, None, None), (901, "", "en", "s1", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(dict.fromkeys(("keep", "_site", "_section"), F.lit("taken")))
    judged = {r.doc_id: r for r in quality.judge_quality(docs, spark.createDataFrame(labels, LABELS)).collect()}
    right = sum(judged[i].keep == (i % 4 != 0) for i in range(300, 400))
    assert len(judged) == len(rows) and right >= 98
    untaught = quality.judge_quality(docs, spark.createDataFrame([], LABELS))
    assert untaught.where("keep").count() == len(rows)
    assert quality.judge_quality(empty, spark.createDataFrame(labels, LABELS)).count() == 0


def test_shards_are_even_and_hold_equal_texts_together(spark, docs, rows, empty):
    copies = spark.createDataFrame([(700 + i, f"copy {i % 15}", None, None, 0) for i in range(60)] + [(700, "copy 0", None, None, 0)] * 2, SCHEMA)
    got = sharding.balanced_shards(docs.union(copies)).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == len(rows) + 62 and set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for s, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == s) == list(range(n))
    homes = {}
    for r in got:
        if r.doc_id >= 700:
            homes.setdefault(r.text_crc32, set()).add(r.shard)
    assert sum(len(h) for h in homes.values()) <= len(homes) + 3
    assert sharding.balanced_shards(empty).count() == 0


def test_pairs_stay_whole_beside_a_text_larger_than_a_shard(spark):
    texts = ["hot"] * 1000 + [f"pair {i // 2}" for i in range(2000)]
    got = sharding.balanced_shards(spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert set(Counter(r.shard for r in got).values()) == {375} and all(r.linked for r in got)
    homes = {}
    for r in got:
        homes.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert [t for t, h in homes.items() if len(h) > 1] == ["hot"]


def test_mixing_keeps_all_documents_and_repeats_small_sources(spark, docs, rows, empty):
    big = [(i, "a b c d e f", "en", "big" if i % 10 else "small", 0) for i in range(2000)]
    mixed = mixing.mix_sources(spark.createDataFrame(big, SCHEMA).withColumn("epoch", F.lit("taken")))
    uses = {r.source: r for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("docs"), F.first("weight").alias("w")).collect()}
    total = sum(r.n for r in uses.values())
    assert uses["big"].docs == 1800 == uses["big"].n and uses["small"].docs == 200
    assert 200 < uses["small"].n <= 200 * (mixing.MAX_EPOCHS + 0.05)
    assert all(abs(r.n / total - r.w) < 0.02 for r in uses.values())
    assert mixing.mix_sources(docs).select("doc_id").distinct().count() == len(rows)
    assert mixing.mix_sources(empty).count() == 0


def test_fingerprints_estimate_similarity(spark, docs, rows, empty):
    texts = [t or "" for _, t, *_ in rows]
    got = sorted(sketches.fingerprint_documents(docs).collect())
    assert len(got) == len(rows)
    for i, r in enumerate(got):
        text, following = texts[i], texts[(i + 1) % len(texts)]
        half = len(text) // 2
        new = text[: len(text) - half] + following[:half]
        a, b = shingles(text), shingles(new)
        true = len(a & b) / len(a | b) if a | b else 1.0
        assert r.n_chars == len(text) and abs(r.near_edited - true) < 0.1
    assert sketches.fingerprint_documents(empty).count() == 0


def test_short_texts_are_found_in_long_ones(spark):
    rng = random.Random(6)
    long = [sentence(rng, 3000) for _ in range(20)]
    pairs = spark.createDataFrame([(" ".join(t.split()[100:140]), t) for t in long], "short string, long string")
    share = sketches.overlap(sketches.sketch(F.col("short")), sketches.sketch(F.col("long")), contained=True)
    assert [r[0] for r in pairs.select(share).collect()] == [1.0] * 20


def test_long_texts_with_few_copies_are_searched_in_time():
    """Sets of many numbers, each number in a few sets, made up for the test: a search takes no step for each number."""
    rng = np.random.default_rng(1)
    texts = [np.unique(rng.integers(0, 1 << 62, 40_000).astype(np.uint64)) for _ in range(20)]
    sets = [np.sort(rng.permutation(t)[: len(t) - 100 * k]) for t in texts for k in range(4)]
    index, start = near_duplicates.InvertedIndex(sets), time.monotonic()
    assert all(index.search(s).tolist() == list(range(i // 4 * 4, i // 4 * 4 + 4)) for i, s in enumerate(sets))
    assert time.monotonic() - start < 8


def test_counting_shared_shingles_takes_little_memory():
    rng = np.random.default_rng(3)
    owners = np.arange(2000)
    sets = [np.unique(rng.integers(0, 1 << 16, 100, dtype=np.uint64)) for _ in owners]
    rows = near_duplicates.postings(owners, owners // 2, sets, 1)
    tracemalloc.start()
    packed = near_duplicates.count_shared(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25 * sum(map(len, sets))
    labels = {}
    for owner, hashes in zip(owners, sets):
        for h in hashes:
            labels.setdefault(h, set()).add(owner // 2)
    expected = {o: n for o, s in zip(owners, sets) if (n := sum(len(labels[h]) > 1 for h in s))}
    counted = near_duplicates.add_up(packed)
    assert dict(zip(counted["owner"], counted["shared"])) == expected


def test_stages_hand_few_texts_at_a_time_to_python_also_when_run_alone(docs, spark):
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.reject_low_quality):
        spark.conf.unset(corpus_pipeline.BATCH_ROWS)
        with mock.patch.object(near_duplicates, "drop_near_duplicates"), mock.patch.object(quality, "judge_quality"), mock.patch.object(corpus_pipeline, "read_table"):
            stage(spark, docs, "")
        assert int(spark.conf.get(corpus_pipeline.BATCH_ROWS)) <= 1000
    spark.conf.unset(corpus_pipeline.BATCH_ROWS)
