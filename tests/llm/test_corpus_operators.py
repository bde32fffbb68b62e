"""Corpus operators against brute force, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapewatch.llm import (attention, fluency, language, mixing, nearest, neardup, overlap, pages, pii, tokens, toxicity)
from tapewatch.llm.components import UnionFind, connected_components

RNG = random.Random(4)
WORDS = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randint(2, 6))) for _ in range(400)]


def text(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Random texts, near and exact copies, odd and repeated rows."""
    out = [(i, text(RNG.randint(20, 120))) for i in range(60)]
    for i in range(60, 110):
        words = out[i % 7][1].split()
        for _ in range(RNG.randint(0, 3)):
            words[RNG.randrange(len(words))] = RNG.choice(WORDS)
        out.append((i, " ".join(words)))
    return out + [(200, None), (201, ""), (202, " \n"), (203, "one"), (204, "ONE"), (None, out[0][1]), (None, "only here"),
                  out[3], (5, "another text with a repeated id"), (300, text(40_000))]


@pytest.fixture(scope="module")
def documents(spark, rows):
    # A column that clashes with a name that the operators use inside.
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, matches int").repartition(4)


def shingles(value: str | None, n: int) -> frozenset:
    words = (value or "").lower().split()
    return frozenset([tuple(words[i: i + n]) for i in range(len(words) - n + 1)] or ([tuple(words)] if words else []))


@pytest.mark.parametrize("block", [256, 6])
def test_near_duplicates_equal_all_pairs(documents, rows, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK_SETS", block)
    sets = [shingles(t, 3) for _, t in rows]
    groups = UnionFind()
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                groups.union(i, j)
    least = defaultdict(lambda: None)
    for i, (doc, _) in enumerate(rows):
        if sets[i] and doc is not None:
            root = groups.find(i)
            least[root] = doc if least[root] is None else min(doc, least[root])
    want = Counter()
    for i, (doc, _) in enumerate(rows):
        component = least[groups.find(i)] if sets[i] else None
        component = doc if component is None else component
        want[doc, len(sets[i]), component] += 1
    got = neardup.near_duplicates(documents, 3, 85)
    assert Counter(tuple(r)[:3] for r in got.select("doc_id", "n_shingles", "component_id").collect()) == want
    assert got.where("kept <> (doc_id = component_id)").count() == 0


def test_components_by_star_steps(spark, monkeypatch):
    monkeypatch.setattr("tapewatch.llm.components.TASK_EDGES", 0)
    edges = [(RNG.randrange(300), RNG.randrange(300)) for _ in range(150)] + [(i, i + 1) for i in range(500, 560)]
    groups = UnionFind()
    for a, b in edges:
        groups.union(a, b)
    got = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(6)).collect()
    assert {r[0]: r[1] for r in got} == {x: groups.find(x) for e in edges for x in e if e[0] != e[1]}


def test_benchmark_overlap_equals_a_scan_of_all_windows(spark, documents, rows, monkeypatch):
    items = [(1, " ".join(rows[2][1].split()[4:30])), (12, rows[300 % 60][1].upper()), (3, "repeated id"), (4, None), (5, "..."), (1, "one")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, value in items:
        words = (value or "").lower().replace(".", " ").split()
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[k: k + n])].add(str(item))
    want = Counter()
    for doc, value in rows:
        words, hit, found = (value or "").lower().split(), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k: k + n]) in windows:
                    found |= windows[tuple(words[k: k + n])]
                    hit.update(range(k, k + n))
        want[doc, len(words), len(hit), len(found)] += 1
    assert sum(n for (_, _, hit, _), n in want.items() if hit) > 3
    for block_words in (overlap.BLOCK_WORDS, 20):  # also with the benchmark in several blocks
        monkeypatch.setattr(overlap, "BLOCK_WORDS", block_words)
        got = overlap.contamination(documents, bench).select("doc_id", "n_words", "n_hit", "n_items").collect()
        assert Counter(map(tuple, got)) == want


def test_token_counts_of_every_prefix_equal_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary())
    count = lambda s: len(library.encode(s, add_special_tokens=False).ids)
    parts = ["foo", "  bar", " ", "\n", "'ll", "'re", "don't", "<|endoftext|>", "<|endo", "é", "日本", "😀", "123", "a" * 40]
    texts = ["".join(RNG.choice(parts) for _ in range(RNG.randint(0, 8))) for _ in range(60)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = tokens.token_counts(docs, vocabulary()).withColumns({
        "prefixes": tokens.prefix_tokens("token_steps"), "fit": tokens.fitting_characters("token_steps", 4),
        "five": tokens.tokens_before("token_steps", F.lit(5))})
    for row in counted.collect():
        value = texts[row.doc_id] or ""
        want = [count(value[:i]) for i in range(len(value) + 1)]
        assert row.prefixes == want and len(row.token_steps) == len(value)
        assert (row.n_tokens, row.n_bytes) == (want[-1], len(value.encode()))
        assert row.fit == max(i for i, n in enumerate(want) if n <= 4)
        assert row.five == want[min(5, len(value))]


def test_vector_search_finds_nine_in_ten(spark):
    vectors = np.random.default_rng(1).standard_normal((1500, 16))
    data = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>").repartition(3)
    got = defaultdict(list)
    for r in nearest.nearest_vectors(table, table.where("vec_id % 50 = 0"), 10).collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 50))
    found = 0
    for q, rows_ in got.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        found += len({v for _, v, _ in rows_} & set(np.argsort(-scores)[:10].tolist()))
        assert [r[0] for r in sorted(rows_)] == list(range(1, 11))
        assert all(abs(s - scores[v]) < 1e-9 for _, v, s in rows_)
    assert found >= 0.9 * 10 * len(got)


def test_windows_are_worked_out_once_for_all_queries():
    vectors = np.random.default_rng(2).standard_normal((2000, 32))
    longest = np.sqrt((vectors ** 2).sum(axis=1)).max()
    index = nearest.CollisionIndex(np.arange(2000), vectors, longest)
    place = np.append(vectors[7] / np.sqrt(vectors[7] @ vectors[7]), 0.0) @ index.lines
    rest = np.sqrt(longest ** 2 - (vectors ** 2).sum(axis=1))
    places = np.hstack([vectors, rest[:, None]]) @ index.lines / longest
    around = np.clip(np.rint(place / nearest.CELL), -(nearest.CELLS // 2), nearest.CELLS // 2) * nearest.CELL
    want = (np.abs(places - around) <= nearest.HALF_WIDTH).sum(axis=1)
    # Single precision may put a vector on a window's edge to either side.
    assert np.abs(index.collisions(place).astype(int) - want).max() <= 1


def test_languages_of_held_out_and_mixed_texts():
    letters = {"xa": "abcdei", "xb": "mnopru"}
    word = lambda lang: "".join(RNG.choice(letters[lang]) for _ in range(RNG.randint(2, 7)))
    make = lambda lang, n: " ".join(word(lang) for _ in range(n))
    model = language.LanguageModel([(make(lang, 80), lang) for lang in letters for _ in range(30)])
    texts = [make(lang, 30) for lang in letters for _ in range(20)]
    names, scores = model.predict(texts + [None, "", "12 !", "½ ² Ⅳ"])
    assert names == ["xa"] * 20 + ["xb"] * 20 + ["und"] * 4 and scores.min() >= 0 and scores.max() <= 1
    _, found = model.word_probabilities([make("xa", 20) + " " + make("xb", 20)])
    assert (found.argmax(axis=1) == [0] * 20 + [1] * 20).mean() > 0.9


def test_toxicity_reads_clauses():
    # Insults made up for the test stand among neutral words.
    insults = ["zorgnik", "blaffex", "quimpod"]
    sample = [(text(30) + (f" {RNG.choice(insults)} " + text(5) if i % 2 else ""), i % 2) for i in range(120)]
    model = toxicity.ToxicityModel([t for t, _ in sample], [y for _, y in sample])
    assert set(insults) <= set(model.grammar.insults)
    scores = model.scores([text(20) + " zorgnik", text(20), None, ""])
    assert scores[0] > 0.5 > scores[1:].max()
    (_, _, plain), = model.grammar.clauses("they are a zorgnik")
    (_, _, negated), = model.grammar.clauses("they are not a zorgnik")
    (_, _, reported), = model.grammar.clauses("someone wrote zorgnik")
    (_, _, aimed), = model.grammar.clauses("you zorgnik. all is well")
    assert "insult" in plain and "negated" in negated and "reported" in reported and "aimed insult" in aimed


def test_toxicity_means_the_same_on_a_larger_table(spark):
    # The insult is made up.
    docs = [(i, "you are a zorgnik" if i % 10 == 0 and i % 30 else f"a calm day number {i}") for i in range(2000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    frame = frame.withColumn("text", F.concat_ws(" ", "text", "doc_id"))  # each text counts once
    labels = frame.selectExpr("doc_id", "cast(doc_id % 10 = 0 as int) as toxic")
    calm = [toxicity.fit_toxicity(frame, labels, rows).scores(["a calm day"])[0] for rows in (200, 2000)]
    assert 0.5 < calm[0] / calm[1] < 2


def test_short_benchmark_items_remove_nothing(spark, tmp_path):
    import corpus_pipeline

    long = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, "the"), (2, long)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "the cat"), (2, f"so {long} it is")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()] == [1]


def test_personal_data_by_format_and_by_context(spark):
    # All identifiers are made up.
    docs = [(i, f"please call us at +1 (555) 010-{i:04d} today") for i in range(12)]
    docs += [(50, "please call us at 5550100199 today"), (51, "mail a.b@c.example.org, b@x or host 10.0.0.256 and 10.1.2.3"),
             (52, "card 4111 1111 1111 1111 not 4111 1111 1111 1112"), (53, None), (53, None),
             (54, "please call us at 555 010 0199."), (55, "please call us at (555) 010-0199 today")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r for r in pii.personal_data_report(frame).collect()}
    assert got[0].spans == "phone:18:35" and got[0].n_phone == 1
    assert got[50].spans == "phone:18:28" and got[50].n_phone == 0
    assert got[51].spans == "email:5:22,ip:51:59"
    assert got[52].spans == "card:5:24" and got[53].spans == ""
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(frame).collect()}
    assert masked[50] == "please call us at [PHONE] today" and masked[53] is None
    assert masked[54] == "please call us at [PHONE]." and masked[55] == "please call us at [PHONE] today"


def test_secrets_are_found_where_a_name_proves_to_precede_them(spark):
    # All tokens are made up.
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    docs = [(i, f'{text(3)} token = "{digest(i)}" {text(3)}') for i in range(10)]
    docs += [(20, 'my token = "abcd-1234-wxyz" ok'), (21, f"commit {digest(21)} of today"), (22, "TOKEN=zz99zz99 ok")]
    docs += [(30 + i, f'{text(2)} once = "{digest(50)}"') for i in range(20)]  # copies of one value prove nothing
    got = {r.doc_id: r.spans for r in pii.personal_data_report(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for i, value in docs[:10]:
        start = value.index('"') + 1
        assert got[i] == f"secret:{start}:{start + 40}"
    assert got[20] == "secret:12:26" and got[21] == "" and got[22] == "secret:6:14"
    assert not any(got[30 + i] for i in range(20))


def test_personal_data_in_long_odd_texts_takes_linear_time():
    odd = ["1 " * 250_000 + "x", "12-34 " * 80_000 + "a", "9" * 500_000, "a" * 500_000 + "1", "= " * 250_000 + "12345", "a@" * 200_000,
           "( " * 250_000, "(5) " * 120_000, "1.2.3." * 80_000]
    started = time.monotonic()
    for value in odd:
        pii.mentions(value, pii.base_spans(value))
    assert time.monotonic() - started < 30


def test_mixing_meets_its_targets(spark):
    letters = {"left": "abcde", "right": "vwxyz"}
    make = lambda side, n: " ".join("".join(RNG.choice(letters[side]) for _ in range(5)) for _ in range(n))
    docs = [(i, make("left", 30)) for i in range(60)] + [(100 + i, make("right", 30)) for i in range(20)] \
        + [(200 + i, make("left", 15) + " " + make("right", 15)) for i in range(10)] + [(300, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    labels = frame.where("doc_id < 200").select("doc_id", F.when(F.col("doc_id") < 100, "left").otherwise("right").alias("domain"))
    got = mixing.mixing_rates(frame, labels, {"left": 0.4, "right": 0.6}).collect()
    assert len(got) == len(docs) and min(r.rate for r in got) >= 0
    total = np.array([np.array(r.domains) * r.tokens * r.rate for r in got]).sum(axis=0)
    assert abs(total[0] / total.sum() - 0.4) < 0.01


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href="/">Home</a></nav>
      <div class="cookie-notice"><p>We use cookies on this site to give you the best experience that there can be.</p></div>
      <article><header><h1>A &amp; B</h1></header><p>One <b>two</b>\n three.<p>Four<form><label>Mail</label><input></form>
      <section id="comments"><p>I liked this very good article and I will tell all my friends about it.</p></section>
      </article><aside>Side</aside><footer>&copy; us</footer>"""
    assert pages.main_text(page) == "A & B\nOne two three.\nFour"
    assert pages.main_text(None) == pages.main_text("") == ""


def test_broken_pages_take_linear_time():
    started = time.monotonic()
    for page in ["<a " * 350_000, '<a b="' * 150_000, "<!x" * 350_000, "</b>" * 50_000, '<div class="menu">' * 100_000,
                 '<div class="menu">' * 50_000 + "</b><i>x" * 50_000, "<p>x" * 100_000, "<script>" * 100_000]:
        pages.main_text(page)
    assert time.monotonic() - started < 40
    assert pages.main_text('<div class="ad">' * 3000 + "<article><p>Some words here.</p></article>") == "Some words here."


def test_layout_names_do_not_hide_an_article():
    words = "One two three four five six."
    page = f"""<div class="with-sidebar"><article><div class="entry-header"><h1>Head</h1></div><p>{words}</p>
      <div class="share">Share this</div></article></div><div class="comments"><article><p>I liked it a lot.</p></article></div>"""
    assert pages.main_text(page) == f"Head\n{words}"
    assert pages.main_text(f'<main><div class="has-sidebar"><article><p>{words}</p></article></div></main>') == words
    assert pages.main_text(f"<aside><article><p>{words}</p></article></aside>") == ""


def test_fluency_base_counts_and_model(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = fluency.document_fluency(docs, "doc_id % 10 = 0", vocabulary()).collect()
    counts = Counter(w for d, t in rows if d is not None and d % 10 for w in [*(t or "").lower().split(), None])
    total = sum(counts.values())
    score = lambda ws: sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
    want = Counter((d, len((t or "").split()) + 1, total, round(score([*(t or "").lower().split(), None]), 4)) for d, t in rows)
    assert Counter((r.doc_id, r.n_tokens, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 for r in got)


def test_attention_learns_from_every_document(spark):
    seen = ["river", "garden", "window", "doctor", "winter", "dinner", "engine", "planet", "bottle", "forest"]
    unseen = ["summer", "castle", "island", "bridge", "camera", "guitar", "pocket", "silver", "ticket", "turkey"]
    rows = [(10 * i + 1, "the old man and the sea") for i in range(4000)]
    rows += [(50_001 + 10 * i, " ".join([w] * 30)) for i, w in enumerate(seen)]
    rows += [(60_000 + 10 * i, w) for i, w in enumerate(seen + unseen)]
    got = fluency.document_fluency(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id % 10 = 0", vocabulary())
    score = {r.doc_id: r.score for r in got.where("held_out").collect()}
    assert min(score[60_000 + 10 * i] for i in range(10)) > max(score[60_100 + 10 * i] for i in range(10))


def test_attention_sees_several_dozen_tokens_but_no_other_document():
    tokens = np.random.default_rng(3).integers(0, 50, 500)
    model = attention.AttentionModel(np.bincount(tokens, minlength=61), 60)
    last = lambda place, token: model.token_scores(np.concatenate([tokens[:place], [token], tokens[place + 1:]]))[-1]
    assert last(499 - 48, 1) != last(499 - 48, 2)
    tokens[480] = 60
    assert last(479, 1) == last(479, 2)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    labels = spark.createDataFrame([], "doc_id long, toxic int, lang string, domain string")
    assert neardup.near_duplicates(none).count() == 0
    assert overlap.contamination(none, bench).count() == 0
    assert tokens.token_counts(none, vocabulary()).count() == 0
    assert nearest.nearest_vectors(vectors, vectors).count() == 0
    assert pii.personal_data_report(none).count() == 0
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)).count() == 0
    assert language.document_languages(none, language.fit_languages(none, labels)).count() == 0
    assert mixing.mixing_rates(none, labels, {"en": 1.0}).count() == 0
    assert fluency.document_fluency(none, "doc_id = 1", vocabulary()).count() == 0


def test_well_formed_identifiers_equal_a_plain_regex_search():
    import re

    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")),
                "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    parts = ["a.b", "@", "c-d", ".", "x", "1", "255", "256", "0001", "+", "+1 (555) 010-0199", " ", "-", "4111111111111111", "é", "\n", "10.2.3.4"]
    for _ in range(4000):
        value = "".join(RNG.choice(parts) for _ in range(RNG.randint(1, 12)))
        want = [(k, m.start(), m.end()) for k, kind in enumerate(pii.KINDS[:4]) for m in re.finditer(plain[kind], value) if valid(kind, m.group())]
        assert pii.base_spans(value) == want, value
