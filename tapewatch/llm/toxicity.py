"""Toxicity of documents, by a weighted finite-state grammar over clauses.

A lexicon turns the words of a clause into symbols: insult, threat, target,
negation, report, end or other.  Three small transducers rewrite them one after
another: an insult that follows a negation is marked as negated, one after a
reporting verb as reported, and insults and threats in a clause that names a
target as aimed.  Their composition is one machine.  Only clauses that hold an
insult or a threat are read, as all others weigh nothing.

General words are listed below.  Further insults, also as word stems, and the
weights of the grammar's output are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.linear import fit_softmax, predict
from tapewatch.llm.tables import labelled_texts

#: General words of the grammar, in English, German, French and Spanish.
THREATS = "kill hurt destroy beat shoot stab strangle burn töten schlagen vernichten tuer frapper détruire matar golpear destruir"
TARGETS = "you your yours yourself du dich dir dein ihr euch tu te toi vous votre tú ti usted ustedes vosotros"
NEGATIONS = "not no never neither nobody nicht kein keine nie ne pas jamais aucun nunca jamás ningún"
REPORTS = "said says called calls wrote writes quoted reported claimed sagte nannte schrieb dit appelé écrit dijo llamó escribió"

OUTPUTS = "insult", "negated", "reported", "aimed insult", "aimed threat"
#: Labelled documents of each class that are sampled to learn from.
TRAINING_ROWS = 2000
_CLAUSE_END = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+")


def negation(state: int, symbol: str) -> tuple[int, str]:
    """An insult at most three words after a negation is negated."""
    if symbol == "negation":
        return 3, "other"
    return max(0, state - 1), "negated" if symbol == "insult" and state else symbol


def reported_speech(state: int, symbol: str) -> tuple[int, str]:
    """What follows a reporting verb in its clause is reported."""
    if symbol == "report":
        return 1, "other"
    return state, "reported" if state and symbol in ("insult", "threat") else symbol


def target(state: int, symbol: str) -> tuple[int, str]:
    """Remember targets (1), insults (2) and threats (4); at the end of the clause say what was aimed."""
    state |= {"target": 1, "insult": 2, "threat": 4}.get(symbol, 0)
    if symbol == "end":
        return 0, "aimed threat" if state & 5 == 5 else "aimed insult" if state & 3 == 3 else "other"
    return state, symbol


def compose(*machines):
    """One transducer that feeds the output of each machine to the next; its arcs are kept once found."""
    arcs: dict = {}

    def step(states: tuple, symbol: str) -> tuple[tuple, str]:
        if (states, symbol) not in arcs:
            after, out = [], symbol
            for machine, state in zip(machines, states):
                state, out = machine(state, out)
                after.append(state)
            arcs[states, symbol] = tuple(after), out
        return arcs[states, symbol]
    return step


class Grammar:
    """The composed transducers with their lexicon of weighted insults; '-' ends a stem."""

    def __init__(self, insults: dict[str, float]) -> None:
        self.insults = insults
        self.symbols = {w: s for s, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS),
                                              ("report", REPORTS)) for w in words.split()}
        self.stems = {len(s) - 1 for s in insults if s.endswith("-")}

    def __getstate__(self):
        return {"insults": self.insults}

    def __setstate__(self, state) -> None:
        self.__init__(state["insults"])

    @property
    def triggers(self) -> ahocorasick.Automaton:
        if not hasattr(self, "_triggers"):
            self._triggers = ahocorasick.Automaton()
            for word in [*THREATS.split(), *(w.rstrip("-") for w in self.insults)]:
                self._triggers.add_word(word, word)
            self._triggers.make_automaton()
            self._step = compose(negation, reported_speech, target)
        return self._triggers

    def read(self, word: str) -> tuple[str, float]:
        """Symbol and weight of a lower-case word."""
        for entry in (word, *(word[:n] + "-" for n in self.stems if len(word) > n)):
            if entry in self.insults:
                return "insult", self.insults[entry]
        return self.symbols.get(word, "other"), 1.0

    def clauses(self, text: str) -> Iterator[tuple[int, int, dict[str, float]]]:
        """Start, end and output weights of each clause that holds an insult or a threat."""
        low = text.lower()
        done = 0
        for at, word in self.triggers.iter(low):
            start = at + 1 - len(word)
            if start < done or start and low[start - 1].isalpha():
                continue
            begin = max(low.rfind(c, done, start) for c in ".!?;:\n") + 1 or done
            end = m.start() if (m := _CLAUSE_END.search(low, at)) else len(low)
            states, found = (0, 0, 0), defaultdict(float)
            for piece in _WORD.findall(low[begin:end]):
                symbol, weight = self.read(piece)
                states, out = self._step(states, symbol)
                if out in OUTPUTS:
                    found[out] += weight
            states, out = self._step(states, "end")
            if out in OUTPUTS:
                found[out] += 1
            done = end
            if found:
                yield begin, end, dict(found)

    def features(self, text: str | None) -> list[float]:
        """How much of each output a text has, on a logarithmic scale, and whether it has any."""
        total = Counter()
        for _, _, found in self.clauses(text or ""):
            total.update(found)
        return [math.log1p(total[x]) for x in OUTPUTS] + [float(any(total.values()))]


def learn_insults(texts: list[str], toxic: list[int]) -> dict[str, float]:
    """Words and stems that tell toxic texts from others, each with its log-odds.

    A term must explain toxic texts that no better term explains, so that words
    which merely recur in copies of a text are left out.
    """
    held = defaultdict(set)
    clean, wholes = Counter(), Counter(toxic)
    for i, (text, label) in enumerate(zip(texts, toxic)):
        words = set(_WORD.findall(text.lower()))
        terms = {w for w in words if 3 < len(w) < 30} | {w[:n] + "-" for w in words for n in (5, 6, 7) if n < len(w)}
        if label:
            for term in terms:
                held[term].add(i)
        else:
            clean.update(terms)
    least = max(4, wholes[1] // 250)
    odds = {t: math.log((len(d) + 0.5) / (wholes[1] + 1) * (wholes[0] + 1) / (clean[t] + 0.5))
            for t, d in held.items() if len(d) >= least}
    ranked = sorted((t for t in odds if odds[t] > 1.5), key=lambda t: (-odds[t] * math.sqrt(len(held[t])), t.endswith("-"), t))
    explained: Counter = Counter()
    chosen, seen = {}, set()
    for term in ranked:
        if (where := frozenset(held[term])) in seen:  # the stem of a chosen word
            continue
        # An insult that recurs beside others still counts, if it is common.
        new = sum(not explained[i] for i in held[term])
        if new >= least or len(held[term]) >= max(8 * least, wholes[1] // 10):
            chosen[term] = min(odds[term], 5.0)
            explained.update(where)
            seen.add(where)
    return chosen


class ToxicityModel:
    """A grammar and the weights of its outputs."""

    def __init__(self, texts: list[str], toxic: list[int], drawn: tuple[float, float] = (1.0, 1.0)) -> None:
        """drawn: the share of all clean and of all toxic documents that texts hold; scores refer to all of them."""
        texts = [t or "" for t in texts]
        both = len(set(toxic)) == 2
        self.share = sum(toxic) / len(toxic) if toxic else 0.0
        self.grammar = Grammar(learn_insults(texts, toxic) if both else {})
        self.weights = None
        if both:
            features = np.array([self.grammar.features(t) for t in texts])
            self.weights = fit_softmax(features, np.array(toxic), 2, penalty=1e-3, counts_as=1 / np.array(drawn)[toxic])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; a null text counts as empty."""
        if self.weights is None:
            return np.full(len(texts), self.share)
        return predict(self.weights, np.array([self.grammar.features(t) for t in texts]).reshape(len(texts), -1))[:, 1]


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from labels (doc_id, toxic), fitted on about ``rows`` documents of each class."""
    labels = labels.selectExpr("doc_id", "cast(toxic > 0 as int) as label")
    sample = labelled_texts(documents, labels, rows)
    counts = dict(labels.where("doc_id is not null and label is not null").groupBy("label").count().collect())
    drawn = tuple(min(1.0, rows / counts.get(label, 1)) for label in (0, 1))
    return ToxicityModel([text for text, _ in sample], [label for _, label in sample], drawn)


def score_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """All columns of documents and the probability that the text is toxic; a column of that name is replaced.

    A null or empty text has the score of a text without matched clauses.  If
    the labels name only one class, every text has that class's share.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores([x.as_py() for x in batch["text"]])
            yield batch.append_column(column, pa.array(scores, pa.float64()))

    own = documents.drop(column)
    return own.mapInArrow(work, _with(own, column, "double"))


def _with(df: DataFrame, column: str, kind: str):
    return df.select("*", F.lit(None).cast(kind).alias(column)).schema
