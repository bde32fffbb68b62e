"""Exact duplicates, importance resampling and centroid clusters against brute force, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tapewatch.llm import centroids, digests, jobs, resampling

RNG = random.Random(8)
TEXTS = ["", None, "A b", "a B", "Ä b", "ä b", "  ", "same text " * 30, "SAME text " * 30, "x" * 300_000]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder with copies, odd texts, a repeated row and a column that clashes with names used inside."""
    words = ["".join(RNG.choice("abcé-XY9") for _ in range(RNG.randint(1, 5))) for _ in range(80)]
    rows = [(i, RNG.choice(TEXTS) if i % 3 else " ".join(RNG.choice(words) for _ in range(RNG.randint(1, 60)))) for i in range(200)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(*r, 1) for r in [*rows, rows[5]]], "doc_id long, text string, rank int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, " ".join(words[:20])) for i in range(4)] + [(9, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_exact_duplicates_equal_sql(spark, folder):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet/*.parquet')")
    got = jobs.exact_duplicates(spark, folder).collect()
    assert Counter(map(tuple, got)) == Counter(db.execute(digests.EXACT_DUPLICATES_SQL).fetchall())


def test_digest_index_takes_in_only_new_texts(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "A"), (None, "c")], "doc_id long, text string")
    later = spark.createDataFrame([(9, "B"), (8, "d"), (None, None)], "doc_id long, text string")
    digests.create_index(spark, "texts_seen", str(tmp_path / "index"), buckets=4)
    for delivery in (docs, later, docs, later.limit(0)):  # adding the same rows again changes nothing
        digests.append_new(digests.text_digests(delivery), "texts_seen")
    spark.sql("DROP TABLE texts_seen")  # the folder stays and can be opened again
    digests.create_index(spark, "texts_seen", str(tmp_path / "index"), buckets=4)
    assert spark.table("texts_seen").count() == 5
    found = digests.text_digests(later)
    got = digests.exact_duplicates(found, digests.kept_texts(found, "texts_seen")).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got} == {(9, 2, 1, False), (8, 8, 1, True), (None, None, 1, True)}
    plan = spark.table("texts_seen").join(found.hint("merge"), "digest")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "SelectedBucketsCount: 4 out of 4" in plan


def test_digest_index_has_one_file_for_a_bucket(spark, tmp_path, monkeypatch):
    """However many tasks a shuffle has: else an index of many buckets falls into thousands of small files."""
    frame = type(spark.range(0))
    original = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda self, n, *by: original(self, 7, *(by if isinstance(n, int) else (n, *by))))
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    digests.create_index(spark, "texts_in_files", str(tmp_path / "files"), buckets=4)
    digests.append_new(digests.text_digests(docs), "texts_in_files")
    assert spark.table("texts_in_files").count() == 500
    assert len(list((tmp_path / "files").glob("part-*.parquet"))) == 4


@pytest.mark.parametrize("piece", [1 << 20, 16])
def test_feature_hashes_equal_hashes_of_joined_words(monkeypatch, piece):
    monkeypatch.setattr(resampling, "PIECE_BYTES", piece)
    for text in ("", "one", "Two words", "Ünï-cödé 12 and\tmore, of it all; in SEVERAL pieces of a few words each", "w" * 50 + " end"):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        for longest in (1, 2, 3):
            want = Counter(crc32(b" ".join(words[i: i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
            found = list(resampling.feature_hashes(text.encode(), longest))
            assert Counter(h for _, hashes in found for h in hashes.tolist()) == want
            assert sum(n for n, _ in found) == len(words)


def test_importance_sample_equals_brute_force(spark, folder):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    features = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
    bucket = lambda word: crc32(word.encode()) % 10_000
    docs = [(r.doc_id, features(r.text)) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    corpus = Counter(bucket(w) for _, words in docs for w in words)
    target = Counter(bucket(w) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() for w in features(r.text))
    all_s, all_t = sum(corpus.values()), sum(target.values())
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (all_s + 10_000) / ((corpus[b] + 1) * (all_t + 10_000))))
    rows = []
    for doc, words in docs:
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(w)) for w in words)
        rows.append((doc, len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    eligible = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    drawn = eligible[: len(eligible) * 10 // 100]
    want = Counter([(*r, i + 1) for i, r in enumerate(drawn)] + [(*r, None) for r in eligible[len(drawn):]] + [(*r, None) for r in rows if r[1] < 20])
    assert len(drawn) > 5
    assert Counter(map(tuple, jobs.benchmark_like_sample(spark, folder).collect())) == want


def test_ranks_over_several_ranges(spark):
    values = [(RNG.randrange(50), i) for i in range(3000)]
    got = resampling.ranks(spark.createDataFrame(values, "score long, doc_id long").repartition(7), [F.desc("score"), F.asc("doc_id")])
    assert [(r.score, r.doc_id) for r in sorted(got.collect(), key=lambda r: r["rank"])] == sorted(values, key=lambda v: (-v[0], v[1]))
    assert sorted(r["rank"] for r in got.collect()) == list(range(1, 3001))


def test_bit_planes_give_exact_products():
    rng = np.random.default_rng(1)
    for size in (1, 5, 300, 1 << 20):
        a, b = rng.integers(-size, size + 1, (2, 9, 64))
        assert (centroids.from_planes(centroids.to_planes(a)) == a).all()
        assert (centroids.dot_products(centroids.to_planes(a), centroids.to_planes(b)) == a @ b.T).all()


def test_clusters_equal_k_means_on_integers(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(i % 5, 0.3, 64).tolist()) for i in range(300)]
    vectors += [(300, vectors[7][1]), (7, vectors[7][1]), (301, [0.0] * 64), (302, [1000.5] + [-3000.25] * 63)]
    odd = [(400, None), (401, [1.0] * 63), (402, [float("nan")] * 64), (403, [None] + [1.0] * 63), (404, [float("inf")] * 64), (405, [])]
    df = spark.createDataFrame([(*v, 1) for v in vectors + odd], "vec_id long, embedding array<double>, cluster int").repartition(3)
    values = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors]
    means = [v for _, v in sorted(values, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:12]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda v: min((square(v, m), c) for c, m in enumerate(means))
    for _ in range(3):
        groups = [[v for v in (v for _, v in values) if near(v)[1] == c] for c in range(12)]
        means = [[sum(x) // len(g) for x in zip(*g)] if g else m for g, m in zip(groups, means)]
    inertia = Counter()
    for _, v in values:
        inertia[near(v)[1]] += near(v)[0]
    want = Counter((i, c, d, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, means[c])).encode()).hexdigest())
                   for i, v in values for d, c in [near(v)])
    assert Counter(map(tuple, centroids.cluster_vectors(df, k=12, rounds=3).collect())) == want


def test_empty_tables_and_few_rows(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string"), ("benchmark", "item_id long, text string"),
                         ("embeddings", "vec_id long, embedding array<float>")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.exact_duplicates, jobs.benchmark_like_sample, jobs.vector_clusters):
        assert job(spark, str(tmp_path)).count() == 0
    few = spark.createDataFrame([(1, [0.5] * 64), (None, [0.5] * 64)], "vec_id long, embedding array<float>")
    assert {r.distance for r in centroids.cluster_vectors(few).collect()} == {0}
