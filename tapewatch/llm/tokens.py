"""Exact token counts at every prefix of a text, for byte-level BPE vocabularies.

The last token of an encoded string is the one token that ends there and is
compatible with the last token of what lies before it.  So the encoding of each
prefix extends that of a shorter prefix by one token, and one pass over a text
gives the token count of all its prefixes.  They answer how many tokens a
truncated text has and where to cut for a budget, without encoding again.

They are stored as steps: how the count changes with each character, a number
near zero that takes a few bits on disk.  A word between blanks has the same
steps in every text, so each worker finds them once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.words import row_slices, string_buffers

#: Splits a text into the pieces that a byte-level BPE encodes one by one.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space between two visible characters starts a piece whatever surrounds them.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
_BLANKS = re.compile(r"\s\s")
#: Steps of words and of pieces that a Python worker keeps, and the longest it keeps.
KEPT_WORDS, KEPT_LENGTH = 300_000, 64
NEVER = 1 << 40


def _byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Learned(dict):
    """Results by text, found when first asked for; the memory they take is bounded."""

    def __init__(self, find) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, text: str):
        found = self.find(text)
        if len(text) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[text] = found
        return found


class PrefixCounter:
    """Token counts of all prefixes, for one vocabulary."""

    def __init__(self, vocabulary: str) -> None:
        """vocabulary: the text of a byte-level BPE file of the tokenizers library."""
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        raw = lambda token: "".join(chr(letters[c]) for c in token)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.at_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        ids = {chr(b): b for b in range(256)}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: list[tuple[int, int] | None] = [None] * 256
        for order, (left, right) in enumerate(merges):
            left, right = raw(left), raw(right)
            pair = ids[left], ids[right]
            self.rank.setdefault(pair, order)
            if left + right not in ids:
                ids[left + right] = len(self.parts)
                self.parts.append(pair)
        self.spines: dict[tuple[int, bool], list[tuple[int, int, int]]] = {}
        self.fits: dict[int, bool] = {}
        self.pieces = _Learned(self._piece_steps)
        self.words = _Learned(lambda word: self._plain_steps(" " + word))
        self.ends = ahocorasick.Automaton()
        reachable = [True] * len(self.parts)
        for token, token_id in ids.items():
            if token_id >= 256:
                left, right = self.parts[token_id]
                reachable[token_id] = reachable[left] and reachable[right] \
                    and not self._crossed(left, right, self.rank[left, right])
            if reachable[token_id]:
                self.ends.add_word(token, (len(token), token_id))
        self.ends.make_automaton()

    def _made(self, token: int) -> int:
        return self.rank[self.parts[token]] if self.parts[token] else -1

    def _spine(self, token: int, right: bool) -> list[tuple[int, int, int]]:
        """Fragments at one edge of a token while it is merged: (fragment, made at, used at)."""
        if (found := self.spines.get((token, right))) is None:
            found, used, at = [], NEVER, token
            while True:
                found.append((at, self._made(at), used))
                if self.parts[at] is None:
                    break
                used, at = self._made(at), self.parts[at][right]
            self.spines[token, right] = found
        return found

    def _crossed(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether encoding left + right merges something across their border before ``until``.

        Merges come in the order of their rank and, at equal rank, from the left.
        """
        for a, a_made, a_used in self._spine(left, True):
            for b, b_made, b_used in self._spine(right, False):
                at = self.rank.get((a, b), NEVER)
                if max(a_made, b_made) < at < min(a_used, until) and at <= b_used:
                    return True
        return False

    def piece_counts(self, piece: str) -> list[int]:
        """Token counts of the byte prefixes of one piece."""
        raw = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        last, counts = [-1] * (len(raw) + 1), [0] * (len(raw) + 1)
        known = self.fits
        for at, (size, token) in self.ends.iter(raw):
            end = at + 1
            if last[end] >= 0:
                continue
            start = end - size
            if start:
                pair = last[start] << 32 | token
                fits = known.get(pair)
                if fits is None:
                    if len(known) > 2 * KEPT_WORDS:
                        known.clear()
                    fits = known[pair] = not self._crossed(last[start], token)
                if not fits:
                    continue
            last[end], counts[end] = token, counts[start] + 1
        return counts

    def _piece_steps(self, piece: str) -> bytes:
        counts = self.piece_counts(piece)
        if not piece.isascii():
            counts = [0, *(counts[at] for at in accumulate(len(c.encode("utf-8", "surrogatepass")) for c in piece))]
        if piece in ("'re", "'ve", "'ll"):
            counts[2] = 2  # cut there, it is no contraction but a quote and a letter
        return bytes([(after - before) & 255 for before, after in pairwise(counts)])

    def _plain_steps(self, text: str) -> bytes:
        """Steps of a text without special tokens."""
        pieces = PIECES.findall(text)
        joined = b"".join(map(self.pieces.__getitem__, pieces))
        if not _BLANKS.search(text):
            return joined
        out, at, blank = bytearray(joined), 0, ""
        for piece in pieces:
            if blank and piece[0].isspace():  # cut after this blank, it belongs to the white space before it
                step = sum(self.pieces[blank + piece[0]]) - sum(self.pieces[blank]) & 255
                if at + 1 < len(out):
                    out[at + 1] = out[at + 1] + out[at] - step & 255
                out[at] = step
            at, blank = at + len(piece), piece if piece.isspace() else ""
        return bytes(out)

    def steps(self, text: str) -> bytes:
        """How the token count changes with each character of text, one signed byte for each."""
        out, at = [], 0
        for found in self.at_special.finditer(text) if any(s in text for s in self.special) else ():
            # A special token that is cut short is ordinary text; its last character makes it one token.
            cut, before = self._plain_steps(text[at: found.end() - 1]), self._plain_steps(text[at: found.start()])
            out += [cut, bytes([sum(before) + 1 - sum(cut) & 255])]
            at = found.end()
        first, *rest = SAFE_CUT.split(text[at:])
        return b"".join([*out, self._plain_steps(first), *map(self.words.__getitem__, rest)])


_counters: dict[int, PrefixCounter] = {}


def _counter(vocabulary) -> PrefixCounter:
    """The current job's, one in each Python worker; workers outlive jobs, so an older one goes."""
    if vocabulary.id not in _counters:
        _counters.clear()
        _counters[vocabulary.id] = PrefixCounter(vocabulary.value)
    return _counters[vocabulary.id]


class _Shared:
    """A vocabulary file, read where the job starts and sent to the executors once."""

    def __init__(self, documents: DataFrame, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.broadcast = documents.sparkSession.sparkContext.broadcast(file.read())
        self.id = self.broadcast._jbroadcast.id()

    def __getstate__(self):
        return {"broadcast": self.broadcast, "id": self.id}

    @property
    def value(self) -> str:
        return self.broadcast.value


def token_steps(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, token_steps) of every document; a null text counts as empty.

    Entry i of token_steps is what character i adds to the token count of the
    text before it; it is negative where the character completes a longer token.
    vocabulary is the path of a byte-level BPE file.
    """
    shared = _Shared(documents, vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared)
        for batch in batches:
            for lo, hi in row_slices(batch["text"]):
                texts = batch["text"][lo:hi]
                found = [counter.steps(x.as_py() or "") for x in texts]
                ends = np.cumsum([0, *map(len, found)])
                steps = np.frombuffer(b"".join(found), np.int8)
                totals = np.concatenate([[0], np.cumsum(steps, dtype=np.int64)])[ends]
                yield pa.record_batch([batch["doc_id"][lo:hi], pa.array(np.diff(string_buffers(texts)[0])), pa.array(np.diff(totals)),
                                       pa.ListArray.from_arrays(ends.astype(np.int32), steps)],
                                      names=["doc_id", "n_bytes", "n_tokens", "token_steps"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        work, f"doc_id {kind}, n_bytes long, n_tokens long, token_steps array<tinyint>")


def prefix_tokens(steps: str) -> Column:
    """Token counts of all prefixes, the empty one first, from a column of token steps."""
    none = F.array(F.lit(0))
    return F.aggregate(steps, none, lambda counts, step: F.concat(counts, F.array(F.element_at(counts, -1) + step)))


def tokens_before(steps: str, characters: Column) -> Column:
    """Token count of a text cut after so many characters."""
    return F.aggregate(F.slice(steps, F.lit(1), characters.cast("int")), F.lit(0), lambda n, step: n + step)


def fitting_characters(steps: str, budget: int) -> Column:
    """Length of the longest prefix with at most ``budget`` tokens."""
    at = F.struct(F.lit(0).alias("length"), F.lit(0).alias("tokens"), F.lit(0).alias("fits"))

    def extend(s: Column, step: Column) -> Column:
        length, tokens = s["length"] + 1, s["tokens"] + step
        return F.struct(length.alias("length"), tokens.alias("tokens"), F.when(tokens <= budget, length).otherwise(s["fits"]).alias("fits"))

    return F.aggregate(steps, at, extend, lambda s: s["fits"])


def token_counts(documents: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit, token_steps) of every document; see ``token_steps``."""
    return token_steps(documents, vocabulary).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"),
                                                     "token_steps")
