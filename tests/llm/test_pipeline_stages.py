"""Stages of the corpus pipeline on small texts made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

RNG = random.Random(2)
WORDS = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randint(3, 7))) for _ in range(500)]
#: Names that the operators use inside, as columns of the user.
CLASHING = "_hash", "_id", "_spans", "_toxicity", "toxicity", "_words", "_matches", "text_hash", "rate"


def text(n: int = 40) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path, base, passage = str(tmp_path_factory.mktemp("corpus")), text(80), text(12)
    toxic = [f"{text(10)}. You are a worthless idiot. {text(10)}." for _ in range(60)]
    texts = {i: text() for i in range(200)} | {i + 200: t for i, t in enumerate(toxic)} | {
        300: base, 301: base, 302: base + " end", 303: f"{text(5)} {passage} {text(5)}", 304: "write to ann.lee@example.org today",
        305: None, 306: ""}
    spark.createDataFrame([(i, t, "en" if i % 2 else "de", "web", len(t or ""), *([str(i)] * len(CLASHING))) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long, "
                          + ", ".join(f"{c} string" for c in CLASHING)).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 7 > 0), int(200 <= i < 250)) for i in range(250)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("a", passage), ("b", WORDS[0])], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("stage, gone, changed", [
    (pipeline.drop_toxic, set(range(200, 260)), {}),
    (pipeline.keep_one_of_each_group, {301, 302}, {}),
    (pipeline.drop_contaminated, {303}, {}),
    (pipeline.mask_identifiers, set(), {304: "write to [EMAIL] today"}),
])
def test_stage_drops_and_changes_only_what_it_should(spark, folder, stage, gone, changed):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, out = {r.doc_id: r for r in docs.collect()}, stage(spark, docs, folder)
    assert out.columns == docs.columns
    after = {r.doc_id: r for r in out.collect()}
    assert set(before) - set(after) == gone
    for i, row in after.items():
        assert row.text == changed.get(i, before[i].text) and row.n_chars == (len(row.text) if row.text else row.n_chars)
        assert [row[c] for c in CLASHING] == [str(i)] * len(CLASHING)


def test_mixing_adds_rates_and_keeps_other_columns(spark, folder, monkeypatch):
    monkeypatch.setattr(pipeline.jobs, "DOMAIN_TARGETS", {"en": 0.6, "de": 0.3, "poor": 0.1})
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = pipeline.mix_domains(spark, docs, folder)
    assert set(out.columns) == {*docs.columns, "tokens", "domains"}
    for row in out.collect():
        assert row.rate > 0 and row._hash == str(row.doc_id)


def test_no_documents(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
