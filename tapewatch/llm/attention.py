"""A small causal self-attention model over subword ids, trained and run with numpy.

Each token is predicted from the tokens before it: the last one asks, and all of
its context answer in proportion to how well they match and how far back they
are.  Tokens are taken in rows of SPAN that also see the row before, so windows
overlap and every token is scored once, with SPAN to 2 * SPAN - 1 tokens of
context.  What lies before a document's start is masked.  The answer names a
group of tokens of similar frequency, and then a token of the group.  Rare
tokens share one place, divided by frequency.
"""

from __future__ import annotations

import numpy as np

#: Width of the vectors, tokens in a row, ids with vectors of their own, groups of tokens and tokens in a group.
WIDTH, SPAN, INPUTS, GROUPS, MEMBERS = 16, 48, 2048, 32, 32
OUTPUTS = GROUPS * MEMBERS
#: Tokens whose attention is computed at a time, tokens scored at a time, and tokens of a training step.
PART, CHUNK, STEP = 8 * SPAN, 320 * SPAN, 160 * SPAN
#: What an id has: vectors with which it asks, is asked, answers, and speaks for itself.
ASK, KEY, ANSWER, OWN = (slice(i * WIDTH, (i + 1) * WIDTH) for i in range(4))
_SCALE = np.float32(WIDTH ** -0.5)


def _pairs(rows: np.ndarray) -> np.ndarray:
    """Each row of SPAN positions with the one before it, without a copy."""
    step = rows.strides[0]
    return np.lib.stride_tricks.as_strided(rows, (len(rows) // SPAN - 1, 2 * SPAN, rows.shape[1]), (SPAN * step, step, rows.strides[1]))


#: How far a key lies behind the token that asks.
_BACK = SPAN + np.arange(SPAN)[:, None] - np.arange(2 * SPAN)


class AttentionModel:
    """Probabilities of token streams in which ``end`` closes every document."""

    def __init__(self, counts: np.ndarray, end: int, seed: int = 7) -> None:
        """counts: how often the corpus holds each token id."""
        rng = np.random.default_rng(seed)
        self.end, self.steps = end, 0.0
        counts = counts + 0.1
        order = np.argsort(-counts, kind="stable")
        self.input = np.full(len(counts), INPUTS - 1, np.int16)
        self.input[order[: INPUTS - 1]] = np.arange(min(len(counts), INPUTS - 1))
        self.output = np.full(len(counts), OUTPUTS - 1, np.int16)
        self.output[order[: OUTPUTS - 1]] = np.arange(min(len(counts), OUTPUTS - 1))
        rare = self.output == OUTPUTS - 1
        self.inner = np.where(rare, np.log10(counts / max(counts[rare].sum(), 1e-9)), 0.0)
        share = np.maximum(np.bincount(self.output, counts, OUTPUTS), 1e-6).reshape(GROUPS, MEMBERS)
        first = {"ids": rng.normal(0, 0.1, (INPUTS, 4 * WIDTH)), "back": np.zeros(2 * SPAN),
                 "group": rng.normal(0, 0.1, (WIDTH, GROUPS)), "group_bias": np.log(share.sum(axis=1) / share.sum()),
                 "member": rng.normal(0, 0.1, (GROUPS, WIDTH, MEMBERS)),
                 "member_bias": np.log(share / share.sum(axis=1, keepdims=True))}
        self.shapes = {n: x.shape for n, x in first.items()}
        weights = np.concatenate([x.ravel() for x in first.values()])
        #: The weights, and the running means of their slopes and of the squares of these.
        self.state = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)]).astype(np.float32)

    def _named(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Views of a row of ``state`` by name."""
        out, at = {}, 0
        for name, shape in self.shapes.items():
            size = int(np.prod(shape))
            out[name] = flat[at: at + size].reshape(shape)
            at += size
        return out

    def _context(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Input ids before each token and the number of its document, after a row of padding and up to a full row."""
        pad = -len(tokens) % SPAN
        ids = self.input[np.concatenate([np.full(SPAN + 1, self.end), tokens[:-1], np.full(pad, self.end)])]
        documents = np.concatenate([np.full(SPAN, -1), [0], np.cumsum(tokens[:-1] == self.end), np.full(pad, -2)])
        return ids, documents

    def _attend(self, p: dict[str, np.ndarray], ids: np.ndarray, documents: np.ndarray):
        """Vectors, weights and answers for all positions but the first row; a last column of ones sums the weights."""
        vectors = p["ids"][ids]
        answers = np.ones((len(ids), WIDTH + 1), np.float32)
        answers[:, :WIDTH] = vectors[:, ANSWER]
        ask = (vectors[SPAN:, ASK] * _SCALE).reshape(-1, SPAN, WIDTH)
        weight = ask @ _pairs(np.ascontiguousarray(vectors[:, KEY])).transpose(0, 2, 1)
        weight += np.where(_BACK >= 0, p["back"][np.maximum(_BACK, 0)], np.float32(-1e9))
        mixed = np.flatnonzero(documents[:-SPAN: SPAN] != documents[2 * SPAN - 1:: SPAN])
        if len(mixed):
            own = documents.reshape(-1, SPAN)
            around = np.concatenate([own[mixed], own[mixed + 1]], axis=1)
            weight[mixed] = np.where(own[mixed + 1][:, :, None] == around[:, None, :], weight[mixed], np.float32(-1e9))
        np.minimum(weight, 80, out=weight)  # what exp can hold
        np.exp(weight, out=weight)
        answer = (weight @ _pairs(answers)).reshape(-1, WIDTH + 1)
        total = answer[:, WIDTH:] + np.float32(1e-30)
        return vectors, ask, weight, total, answer[:, :WIDTH] / total

    def _by_group(self, wanted: np.ndarray):
        """Group and member of each wanted output, and the positions of each group that occurs."""
        group, member = np.divmod(wanted, MEMBERS)
        order = np.argsort(group.astype(np.int8), kind="stable")
        edges = np.searchsorted(group[order], np.arange(GROUPS + 1))
        return group, member, [(g, order[edges[g]: edges[g + 1]]) for g in range(GROUPS) if edges[g] < edges[g + 1]]

    def token_scores(self, tokens: np.ndarray) -> np.ndarray:
        """log10 probability of every token of a stream."""
        def chosen(logits: np.ndarray, wanted: np.ndarray) -> np.ndarray:
            np.clip(logits, -80, 80, out=logits)
            own = logits[np.arange(len(logits)), wanted]
            return own - np.log(np.exp(logits, out=logits) @ np.ones(logits.shape[1], np.float32))

        out = np.empty(len(tokens))
        if not len(tokens):
            return out
        p = self._named(self.state[0])
        ids, documents = self._context(tokens)
        wanted = self.output[tokens]
        for lo in range(0, len(tokens), CHUNK):
            hi = min(lo + CHUNK, len(ids) - SPAN)
            found = []
            for a in range(lo, hi, PART):
                b = min(a + PART, hi) + SPAN
                vectors, *_, answer = self._attend(p, ids[a:b], documents[a:b])
                found.append(answer + vectors[SPAN:, OWN])
            hi = min(hi, len(tokens))
            state = np.concatenate(found)[: hi - lo]
            group, member, groups = self._by_group(wanted[lo:hi])
            score = chosen(state @ p["group"] + p["group_bias"], group)
            for g, at in groups:
                score[at] += chosen(state[at] @ p["member"][g] + p["member_bias"][g], member[at])
            out[lo:hi] = score / np.log(10)
        return out + self.inner[tokens]

    def learn(self, tokens: np.ndarray, rate: float) -> None:
        """One pass over a stream, with a step for about every STEP tokens; a shorter stream counts as part of one."""
        if not len(tokens):
            return
        ids, documents = self._context(tokens)
        wanted = self.output[tokens]
        part = np.float32(min(1.0, len(tokens) / STEP))
        edges = np.linspace(0, -(-len(tokens) // SPAN), max(1, len(tokens) // STEP) + 1).astype(int) * SPAN
        for lo, hi in zip(edges, edges[1:]):
            slope = self._slopes(ids[lo: hi + SPAN], documents[lo: hi + SPAN], wanted[lo:hi])
            weights, m, v = self.state
            self.steps += part
            m += np.float32(0.1) * part * (slope - m)
            v += np.float32(0.02) * part * (slope * slope - v)
            pace = np.float32(rate / (1 - 0.9 ** self.steps)), np.float32(1 / (1 - 0.98 ** self.steps))
            weights -= part * pace[0] * m / (np.sqrt(v * pace[1]) + np.float32(1e-8))

    def _slopes(self, ids: np.ndarray, documents: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Slopes of the mean loss of the wanted outputs in all weights."""
        p, flat = self._named(self.state[0]), np.zeros(self.state.shape[1], np.float32)
        d, n = self._named(flat), len(wanted)
        parts = [(a, min(a + PART, len(ids) - SPAN) + SPAN) for a in range(0, len(ids) - SPAN, PART)]
        found = [self._attend(p, ids[a:b], documents[a:b]) for a, b in parts]
        state = np.concatenate([x[-1] + x[0][SPAN:, OWN] for x in found])
        d_state = np.zeros_like(state)

        def missed(logits: np.ndarray, wanted: np.ndarray) -> np.ndarray:
            np.clip(logits, -80, 80, out=logits)
            np.exp(logits, out=logits)
            logits /= (logits @ np.ones(logits.shape[1], np.float32))[:, None]
            logits[np.arange(len(logits)), wanted] -= 1
            logits /= np.float32(n)
            return logits

        group, member, groups = self._by_group(wanted)
        miss = missed(state[:n] @ p["group"] + p["group_bias"], group)
        d["group"][:], d["group_bias"][:] = state[:n].T @ miss, miss.sum(axis=0)
        d_state[:n] = miss @ p["group"].T
        for g, at in groups:
            mine = state[at]
            miss = missed(mine @ p["member"][g] + p["member_bias"][g], member[at])
            d["member"][g], d["member_bias"][g] = mine.T @ miss, miss.sum(axis=0)
            d_state[at] += miss @ p["member"][g].T
        d_ids, back = np.zeros((len(ids), 4 * WIDTH), np.float32), np.zeros((SPAN, 2 * SPAN), np.float32)
        d_ids[SPAN:, OWN] = d_state
        for (a, b), (vectors, ask, weight, total, answer) in zip(parts, found):
            mine = d_state[a: b - SPAN]
            weight /= total.reshape(-1, SPAN, 1)
            rows = mine.reshape(-1, SPAN, WIDTH)
            pull = rows @ _pairs(np.ascontiguousarray(vectors[:, ANSWER])).transpose(0, 2, 1)
            pull -= (mine * answer).sum(axis=1).reshape(-1, SPAN, 1)
            pull *= weight
            back += pull.sum(axis=0)
            d_ids[a + SPAN: b, ASK] = (pull @ _pairs(np.ascontiguousarray(vectors[:, KEY]))).reshape(-1, WIDTH) * _SCALE
            for part, values in ((KEY, pull.transpose(0, 2, 1) @ ask), (ANSWER, weight.transpose(0, 2, 1) @ rows)):
                d_ids[a: b - SPAN, part] += values[:, :SPAN].reshape(-1, WIDTH)
                d_ids[a + SPAN: b, part] += values[:, SPAN:].reshape(-1, WIDTH)
        d["back"][:] = np.bincount(np.maximum(_BACK, 0).ravel(), np.where(_BACK >= 0, back, 0).ravel(), 2 * SPAN)
        at = ids.astype(np.int64)[:, None] * (4 * WIDTH) + np.arange(4 * WIDTH)
        np.add.at(d["ids"].reshape(-1), at.ravel(), d_ids.ravel())
        return flat
