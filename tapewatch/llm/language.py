"""Language of every word and document, by a linear-chain conditional random field.

A word's letters vote for its language: prefixes, suffixes, letter n-grams and
whether a language's lexicon holds the word.  Learned transitions tie it to its
neighbours, and forward-backward turns both into a probability for each
language, so that a text which switches language within a sentence is labelled
word by word.  A document's language is the one with most of its words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tapewatch.llm.tables import labelled_texts
from tapewatch.llm.words import row_slices

#: Labelled documents of each language that are sampled to learn from, and training sequences made of them.
TRAINING_ROWS, SEQUENCES = 200, 1500
#: Words that are labelled together; words whose features a Python worker keeps.
WINDOW, KEPT_WORDS = 64, 600_000
BUCKETS, MOST_FEATURES = 1 << 15, 28
UNKNOWN = "und"
_WORD = regex.compile(r"\p{L}++")


def word_features(word: str) -> list[int]:
    """Hashed affixes and letter n-grams of a lower-case word, and the word itself."""
    names = [f"={word}"] + [f"<{word[:n]}" for n in (1, 2, 3)] + [f"{word[-n:]}>" for n in (1, 2, 3)]
    names += [word[i: i + n] for n in (2, 3) for i in range(min(len(word) - n + 1, 10))]
    return [zlib.crc32(x.encode("utf-8", "surrogatepass")) % BUCKETS for x in names[:MOST_FEATURES]]


def forward_backward(emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray,
                     expect: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Marginals (sequence, place, label) and, if asked for, expected transitions of sequences of unequal length."""
    rows, places, labels = emissions.shape
    step = np.exp(transitions - transitions.max())
    local = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    ahead, back = np.empty_like(local), np.ones_like(local)
    for t in range(places):
        ahead[:, t] = local[:, t] * (ahead[:, t - 1] @ step if t else 1.0)
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(places - 2, -1, -1):
        value = (local[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] = np.where((t + 1 < lengths)[:, None], value / value.sum(axis=1, keepdims=True), 1.0)
    marginals = ahead * back
    marginals /= marginals.sum(axis=2, keepdims=True)
    pairs = np.zeros((labels, labels))
    for t in range(places - 1 if expect else 0):
        inside = t + 1 < lengths
        both = ahead[inside, t][:, :, None] * step * (local[inside, t + 1] * back[inside, t + 1])[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return marginals, pairs


class LanguageModel:
    """Weights of word features and transitions, learned from labelled texts."""

    def __init__(self, sample: list[tuple[str, str]], seed: int = 5) -> None:
        sample = [(_WORD.findall(text.lower()), lang) for text, lang in sample]
        sample = [(words, lang) for words, lang in sample if words]
        self.languages = sorted({lang for _, lang in sample})
        self.lexicon = self._lexicon(sample)
        self._forget()
        self.weights = np.zeros((BUCKETS + len(self.languages), len(self.languages)))
        self.transitions = np.zeros((len(self.languages),) * 2)
        if len(self.languages) > 1:
            self._fit(sample, np.random.default_rng(seed))
        self._forget()

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("rows", "emissions")}

    def __setstate__(self, state) -> None:
        self.__dict__.update(state)
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.emissions = np.zeros((1024, len(self.languages)), np.float32)

    def _lexicon(self, sample) -> dict[str, int]:
        """Words that recur in the documents of one language and hardly in others."""
        held = [Counter() for _ in self.languages]
        for words, lang in sample:
            held[self.languages.index(lang)].update(set(words))
        every = sum(held, Counter())
        return {w: k for k, words in enumerate(held) for w, n in words.items() if n >= 5 and n >= 0.8 * every[w]}

    def _features(self, word: str) -> list[int]:
        found = word_features(word)
        return found + [BUCKETS + self.lexicon[word]] if word in self.lexicon else found

    def _sequences(self, sample, rng) -> tuple[list[list[str]], np.ndarray]:
        """Training sequences that switch language every few words."""
        by = [[words for words, lang in sample if lang == name] for name in self.languages]
        texts, labels = [], np.zeros((SEQUENCES, WINDOW), np.int64)
        for i in range(SEQUENCES):
            words: list[str] = []
            while len(words) < WINDOW:
                k = int(rng.integers(len(by)))
                source = by[k][int(rng.integers(len(by[k])))]
                start, size = int(rng.integers(len(source))), int(rng.integers(3, 40))
                part = source[start: start + size][: WINDOW - len(words)]
                labels[i, len(words): len(words) + len(part)] = k
                words += part
            texts.append(words)
        return texts, labels

    def _fit(self, sample, rng, steps: int = 40, rate: float = 0.15) -> None:
        texts, labels = self._sequences(sample, rng)
        known: dict[str, int] = {}
        ids = np.array([[known.setdefault(w, len(known)) for w in words] for words in texts])
        blank = len(self.weights)  # a feature without weight fills the rows up
        features = np.full((len(known), MOST_FEATURES + 1), blank)
        for word, i in known.items():
            found = self._features(word)
            features[i, : len(found)] = found
        count, wanted = len(self.languages), np.eye(len(self.languages))[labels]
        seen = np.zeros((count, count))
        np.add.at(seen, (labels[:, :-1], labels[:, 1:]), 1)
        lengths = np.full(len(texts), WINDOW)
        moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (self.weights, self.transitions)]
        for step in range(1, steps + 1):
            scores = np.vstack([self.weights, np.zeros(count)])[features].sum(axis=1)
            marginals, pairs = forward_backward(scores[ids], lengths, self.transitions)
            by_word = np.zeros((len(known), count))
            np.add.at(by_word, ids.reshape(-1), (marginals - wanted).reshape(-1, count))
            slope = np.stack([np.bincount(features.reshape(-1), np.repeat(by_word[:, k], features.shape[1]), blank + 1)[:-1]
                              for k in range(count)], axis=1)
            for x, g, (m, v) in zip((self.weights, self.transitions), (slope / labels.size + 1e-6 * self.weights,
                                                                       (pairs - seen) / labels.size), moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                x -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)

    def _rows(self, words: list[str]) -> np.ndarray:
        """Rows of ``emissions`` that hold the scores of words."""
        known = self.rows
        new = [w for w in set(words) if w not in known]
        if new:
            flat, starts = [], []
            for word in new:
                starts.append(len(flat))
                flat += self._features(word)
                known[word] = len(known)
            if len(known) > len(self.emissions):
                self.emissions = np.resize(self.emissions, (2 * len(known), len(self.languages)))
            self.emissions[len(known) - len(new): len(known)] = np.add.reduceat(self.weights[flat], starts)
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def word_probabilities(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(first, probabilities): the words of text i have rows first[i] to first[i + 1]."""
        if len(self.rows) > KEPT_WORDS:
            self._forget()
        split = [_WORD.findall(text.lower()) if text else [] for text in texts]
        sizes = np.array([len(x) for x in split], np.int64)
        first = np.concatenate([[0], np.cumsum(sizes)])
        if not first[-1]:
            return first, np.zeros((0, len(self.languages)))
        rows = self._rows([w for words in split for w in words])
        windows = -(-sizes // WINDOW)
        starts = np.repeat(first[:-1], windows) + WINDOW * (np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows))
        lengths = np.minimum(WINDOW, np.repeat(first[1:], windows) - starts)
        out = np.empty((first[-1], len(self.languages)), np.float32)
        steps = self.transitions.astype(np.float32)
        for a in range(0, len(starts), 2048):
            begin, size = starts[a: a + 2048], lengths[a: a + 2048]
            places = np.minimum(begin[:, None] + np.arange(WINDOW), first[-1] - 1)
            inside = np.arange(WINDOW) < size[:, None]
            found, _ = forward_backward(self.emissions[rows[places]], size, steps, expect=False)
            out[places[inside]] = found[inside]
        return first, out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its mean probability over the words."""
        first, found = self.word_probabilities(texts)
        total = np.vstack([np.zeros(len(self.languages)), np.cumsum(found, axis=0, dtype=np.float64)])
        size = np.diff(first)
        share = (total[first[1:]] - total[first[:-1]]) / np.maximum(size, 1)[:, None]
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = share.argmax(axis=1)
        names = [self.languages[k] if n else UNKNOWN for k, n in zip(best, size)]
        return names, np.where(size > 0, np.clip(share[np.arange(len(best)), best], 0, 1), 0.0)


def fit_languages(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """A model from labels (doc_id, lang), fitted on about ``rows`` documents of each language."""
    return LanguageModel(labelled_texts(documents, labels.selectExpr("doc_id", "lang as label"), rows))


def document_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every document row.

    A text that is null or has no letters is ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in row_slices(batch["text"], 1 << 21):
                part = batch.slice(lo, hi - lo)
                names, scores = shared.value.predict(part["text"].to_pylist())
                yield pa.record_batch([part["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                      names=["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, lang_pred string, score double")
