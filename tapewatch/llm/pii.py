"""Personal data in texts: fixed formats, and what contexts reveal beyond them.

Well-formed e-mail addresses, IP addresses, card and phone numbers are found by
their format.  They are also the seeds of a bootstrap: the words next to a seed
make patterns, and patterns and the shapes of the values that they stand by form
a graph.  Patterns and shapes score each other in turn.  What stands in a
pattern that nearly always goes with one kind is then taken for that kind,
though its format alone would not tell.  Secrets, such as access tokens, have no
format of their own: long hexadecimal values that a text assigns to a name are
their seeds, and count as secrets only where the name proves to be a pattern.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.tables import stored

KINDS = "email", "ip", "card", "phone", "secret"
SECRET = KINDS.index("secret")
#: Different seeds that a pattern needs, the share of one kind from which it is trusted, and rounds of scoring.
LEAST_SEEDS, TRUST, ROUNDS = 8, 0.9, 3

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Words with a digit or an @, and those that are groups of digits.
_MARKED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_NUMBER = re.compile(r"[+0-9()\[\].-]++")
#: What may stand between two groups of one number.
_GAPS = {" ", ") ", " (", "] ", " ["}
_LETTERS = re.compile(r"[^\W_]++")
_HEX = re.compile(r"(?=[0-9]*+[A-Fa-f])(?=[A-Fa-f]*+[0-9])[0-9A-Fa-f]{32,}+")
_EDGES = ".,;:!?\"'()[]{}<>*#$%&|"

SPANS = "array<struct<kind:int,start:int,end:int>>"
MENTIONS = "array<struct<kind:int,start:int,end:int,patterns:array<string>,shape:string,value:long>>"


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield start, free
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of well-formed identifiers, by kind and start, in code points."""
    out = [(0, *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(int(x[-4:]) <= 255 and len(x.lstrip("0")) <= 3 for x in m.group().split(".")):
            out.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                out.append((2, m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
                out.append((3, m.start(), m.end()))
    return out


def _shape(value: str) -> str:
    """The value with runs of letters as a and digits as 0, so that like values share a shape; one shape for all long ones."""
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "0", value)) if len(value) <= 64 else "long"


def _words(text: str, at: int, n: int) -> list[str]:
    """Up to n runs of letters and digits from a position on, in lower case and with digits as 0."""
    out = []
    while len(out) < n and (m := _LETTERS.search(text, at)) is not None:
        out.append(re.sub(r"[0-9]", "0", m.group().lower()))
        at = m.end()
    return out


def _patterns(text: str, backwards: str, start: int, end: int) -> list[str]:
    """The two words before a value, the one before it and the one after it, with _ in the place of the value."""
    before = [w[::-1] for w in _words(backwards, len(text) - start, 2)]
    return [" ".join([*before[n::-1], "_"]) for n in range(len(before))] + [f"_ {w}" for w in _words(text, end, 1)]


def candidates(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """(start, end) of values that may identify someone: with an @ or at least four digits, and outside the spans taken.

    Groups of digits with single blanks between them are one value.  Of an
    assignment in one word, such as id=4711, the value is what is assigned.
    """
    def whole(lo: int, hi: int) -> Iterator[tuple[int, int]]:
        value = text[lo:hi]
        if len(value) >= 5 and ("@" in value or sum(map(value.count, string.digits)) >= 4):
            yield lo - (")" in value and text[max(0, lo - 1): lo] == "("), hi

    taken = sorted(taken)
    k, run = 0, None
    for m in _MARKED.finditer(text):
        word = m.group()
        hi = m.start() + len(word.rstrip(_EDGES))
        lo = max(m.start(), text.rfind("=", m.start(), hi) + 1)
        lo += len(text[lo:hi]) - len(text[lo:hi].lstrip(_EDGES))
        while k < len(taken) and taken[k][1] <= lo:
            k += 1
        free = lo < hi and (k == len(taken) or taken[k][0] >= hi)
        number = free and _NUMBER.fullmatch(text, lo, hi) is not None
        if number and run and text[run[1]: lo] in _GAPS:
            run = run[0], hi
            continue
        if run:
            yield from whole(*run)
        run = (lo, hi) if number else None
        if free and not number:
            yield from whole(lo, hi)
    if run:
        yield from whole(*run)


def mentions(text: str, base: list[tuple[int, int, int]]) -> list[tuple]:
    """(kind, start, end, patterns, shape, value) of seeds and candidates; a candidate that is no seed has no kind."""
    out = list(base)
    for start, end in candidates(text, [s[1:] for s in base]):
        assigned = text[max(0, start - 4): start].rstrip(" \"'")[-1:] in ("=", ":") and _HEX.fullmatch(text, start, end)
        out.append((SECRET if assigned else None, start, end))
    backwards = text[::-1] if out else ""
    return [(kind, start, end, _patterns(text, backwards, start, end), _shape(text[start:end]), crc32(text[start:end].encode()))
            for kind, start, end in out]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = [(n, pa.int32()) for n in ("kind", "start", "end")]
    spans = pa.list_(pa.struct(place))
    found = pa.list_(pa.struct([*place, ("patterns", pa.list_(pa.string())), ("shape", pa.string()), ("value", pa.int64())]))
    for batch in batches:
        base, near = [], []
        for value in batch["text"]:
            text = value.as_py() or ""
            own = base_spans(text)
            base.append([dict(zip(("kind", "start", "end"), s)) for s in own])
            near.append([dict(zip(("kind", "start", "end", "patterns", "shape", "value"), m)) for m in mentions(text, own)])
        yield pa.record_batch([batch["doc_id"], batch["text_hash"], pa.array(base, spans), pa.array(near, found)],
                              names=["doc_id", "text_hash", "base", "mentions"])


def trusted_patterns(found: DataFrame) -> DataFrame:
    """(pattern, found_kind, score) of the patterns that nearly always go with one kind.

    found has a row for each mention and pattern: pattern, shape, value and kind
    (null for a candidate).  A value counts once for a pattern, however often
    copies of a text repeat it.  A pattern's score for a kind is the mean over
    its values, where a seed counts 1 for its own kind and a candidate counts its
    shape's score.  A shape's score is the mean score of the patterns it appears in.
    """
    edges = found.select("pattern", "shape", "kind", "value").distinct().groupBy("pattern", "shape", "kind").agg(F.count("*").alias("n"))
    seeded = edges.where("kind is not null").groupBy("pattern").agg(F.sum("n").alias("seeds")).where(f"seeds >= {LEAST_SEEDS}")
    edges = stored(edges.join(seeded, "pattern"), "pattern-edges")
    kinds = F.explode(F.array(*[F.lit(k) for k in range(len(KINDS))])).alias("as_kind")
    graph = edges.select("pattern", "shape", "kind", "n", kinds)
    shapes = None
    for _ in range(ROUNDS):
        own = F.when(F.col("kind").isNotNull(), (F.col("kind") == F.col("as_kind")).cast("double"))
        if shapes is None:
            scored = graph.where("kind is not null").withColumn("value", own)
        else:
            scored = graph.join(shapes, ["shape", "as_kind"], "left").withColumn("value", F.coalesce(own, "shape_score", F.lit(0.0)))
        patterns = scored.groupBy("pattern", "as_kind").agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("score"))
        shapes = stored(graph.join(patterns, ["pattern", "as_kind"]).groupBy("shape", "as_kind")
                        .agg((F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("shape_score")), "shape-scores")
    return patterns.where(F.col("score") >= TRUST).select("pattern", F.col("as_kind").alias("found_kind"), "score")


def personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, base, spans) of every document row; a null text counts as empty.

    base holds the well-formed identifiers, spans also those that their context
    reveals: kind (place in KINDS), start and end in code points, by kind and start.
    A value in patterns of several kinds has that of the best.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    found = stored(texts.mapInArrow(_find, f"doc_id {kind}, text_hash long, base {SPANS}, mentions {MENTIONS}"), "mentions")
    each = found.select("doc_id", "text_hash", F.explode("mentions").alias("m")).select("doc_id", "text_hash", "m.*") \
        .withColumn("pattern", F.explode("patterns"))
    more = each.where(f"kind is null or kind = {SECRET}").join(trusted_patterns(each), "pattern") \
        .groupBy("doc_id", "text_hash", "start", "end").agg(F.max(F.struct("score", "found_kind"))["found_kind"].alias("kind")) \
        .groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more")) \
        .select(F.col("doc_id").alias("d"), F.col("text_hash").alias("t"), "more")
    joined = found.join(more, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("t")), "left")
    spans = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(SPANS))))
    return joined.select("doc_id", "text_hash", "base", spans.alias("spans"))


def written(spans: str):
    """Spans as text, kind:start:end joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def personal_data_report(documents: DataFrame) -> DataFrame:
    """doc_id, the number of well-formed identifiers of each kind, a digest of where they are, and all spans."""
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = {k})) as long)").alias(f"n_{name}") for k, name in enumerate(KINDS[:SECRET])]
    return personal_data(documents).select("doc_id", *counts, F.sha2(written("base"), 256).alias("base_sha256"),
                                           written("spans").alias("spans"))


def _mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for value, spans in zip(batch["text"], batch["_spans"]):
            text, parts, free = value.as_py(), [], 0
            for s in sorted(spans.as_py() or [], key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= free:
                    parts += [text[free: s["start"]], f"[{KINDS[s['kind']].upper()}]"]
                free = max(free, s["end"])
            out.append("".join([*parts, text[free:]]) if parts else text)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field("text"), pa.array(out, batch.schema.field("text").type)).drop_columns(["_spans"])


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """All columns of documents, with [EMAIL], [IP], [CARD], [PHONE] or [SECRET] in the place of personal data."""
    own = documents.select([F.col(f"`{c}`") for c in documents.columns])
    spans = personal_data(documents).where("size(spans) > 0").dropDuplicates(["doc_id", "text_hash"]) \
        .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
    joined = own.join(spans, own["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(own["text"]) == F.col("_hash")), "left")
    return joined.drop("_id", "_hash").mapInArrow(_mask, own.schema)
