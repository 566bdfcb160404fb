"""A unigram language model over subwords that sums over all segmentations of a word.

The pieces come from an existing vocabulary. A word's lattice has an edge for every
piece that matches at some position; the forward recursion adds up the probability of
all paths in log space. Characters outside the vocabulary are spelt in bytes. Many
words are processed side by side: position by position, not word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Starts every word, as in the vocabularies that mark spaces this way.
WORD_START = "▁"
_BASE = np.uint64(0x100000001B3)


def read_pieces(model_file: str) -> tuple[list[str], np.ndarray]:
    """Pieces of a sentencepiece vocabulary that can occur in lower-cased words, with log scores.

    Scores of a merge-ordered vocabulary are ranks, not probabilities; they are read as
    Zipf's law has it, so a piece weighs as the inverse of its rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    order = sorted(plain, key=lambda i: -model.get_score(i))
    pieces = [model.id_to_piece(i) for i in order]
    usable = [not any("A" <= c <= "Z" for c in p) and WORD_START not in p[1:] for p in pieces]
    weights = -np.log(np.arange(len(pieces)) + 10.0)
    return [p for p, u in zip(pieces, usable) if u], weights[usable]


def _code_points(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' characters in a row, as numbers, and where each word starts."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return points, np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)


class Lattice:
    """Unigram probabilities of pieces, of a spelt byte and of the end of a word.

    ``log_p`` holds natural logarithms whose probabilities sum to one: one for each
    piece, then one for a spelt byte (shared evenly by the 256 bytes), then the end.
    ``scores`` has one number per piece, or per outcome.
    """

    def __init__(self, pieces: Sequence[str], scores: np.ndarray):
        self.pieces = list(pieces)
        self.log_p = np.append(scores, [scores.min(), scores.max()]) if len(scores) == len(self.pieces) else np.asarray(scores)
        self.log_p = self.log_p - np.logaddexp.reduce(self.log_p)
        points, starts = _code_points(self.pieces)
        sizes = np.diff(starts)
        hashes = np.zeros(len(self.pieces), np.uint64)
        for k in range(sizes.max(initial=0)):
            longer = sizes > k
            hashes[longer] = hashes[longer] * _BASE + points[starts[:-1][longer] + k]
        self.by_size = []
        for size in range(1, sizes.max(initial=0) + 1):
            own = np.flatnonzero(sizes == size)
            own = own[np.argsort(hashes[own])]
            self.by_size.append((hashes[own], own))

    def _edges(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of words, piece ids by (size, position) or -1, and the number of bytes of unknown characters."""
        points, starts = _code_points(words)
        room = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(points))
        ids = np.full((len(self.by_size), len(points)), -1, np.int32)
        hashed = np.zeros(len(points), np.uint64)
        for k, (known, own) in enumerate(self.by_size):
            fit = len(points) - k
            if fit <= 0:
                break
            hashed[:fit] = hashed[:fit] * _BASE + points[k:]
            if len(known):
                at = np.flatnonzero(room > k)
                place = np.minimum(np.searchsorted(known, hashed[at]), len(known) - 1)
                hit = known[place] == hashed[at]
                ids[k, at[hit]] = own[place[hit]]
        spelt = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        spelt = np.where(ids[0] < 0, spelt, 0) if len(ids) else spelt
        return starts, ids, spelt

    def _steps(self, starts: np.ndarray, ids: np.ndarray, spelt: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
        """For each position and edge size: places of the edges' starts, size, log probability and piece."""
        sizes = np.diff(starts)
        order = np.argsort(-sizes, kind="stable")
        falling = -sizes[order]
        byte = self.log_p[-2] - np.log(256)
        for i in range(int(sizes.max(initial=0))):
            at = starts[:-1][order[: np.searchsorted(falling, -i)]] + i  # words longer than i
            unknown = at[spelt[at] > 0]
            if len(unknown):
                yield unknown, 1, spelt[unknown] * byte, np.full(len(unknown), len(self.pieces))
            for k in range(len(ids)):
                found = ids[k, at]
                some = found >= 0
                if some.any():
                    yield at[some], k + 1, self.log_p[found[some]], found[some]

    def log_probability(self, words: Sequence[str]) -> np.ndarray:
        """Natural log probability of each word, over all its segmentations; words start with ``WORD_START``."""
        total, _ = self._forward(*self._edges(words))
        return total + self.log_p[-1]

    def _forward(self, starts: np.ndarray, ids: np.ndarray, spelt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # A word of n characters has n + 1 states; word w's first is at starts[w] + w.
        shift = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        forward = np.full(int(starts[-1]) + len(starts) - 1, -np.inf)
        forward[starts[:-1] + np.arange(len(starts) - 1)] = 0.0
        for at, size, log_p, _ in self._steps(starts, ids, spelt):
            state = at + shift[at]
            forward[state + size] = np.logaddexp(forward[state + size], forward[state] + log_p)
        return forward[starts[1:] + np.arange(len(starts) - 1)], forward

    def expected_counts(self, words: Sequence[str], counts: np.ndarray) -> np.ndarray:
        """How often each outcome is expected in the words' segmentations, ``counts`` saying how often each word occurs."""
        starts, ids, spelt = self._edges(words)
        total, forward = self._forward(starts, ids, spelt)
        shift = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        backward = np.full(len(forward), -np.inf)
        backward[starts[1:] + np.arange(len(starts) - 1)] = 0.0
        expected = np.zeros(len(self.log_p))
        for at, size, log_p, piece in reversed(list(self._steps(starts, ids, spelt))):
            state, word = at + shift[at], shift[at]
            after = backward[state + size] + log_p
            backward[state] = np.logaddexp(backward[state], after)
            used = np.exp(forward[state] + after - total[word]) * counts[word]
            used = np.where(piece == len(self.pieces), used * np.maximum(spelt[at], 1), used)
            expected += np.bincount(piece, used, len(expected))
        expected[-1] = np.sum(counts)
        return expected
