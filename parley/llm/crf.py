"""A small linear-chain conditional random field over word shapes.

A word's score for each tag is a sum of weights of its own features and of those
of its neighbours, so it can be looked up per distinct word; only the transition
weights tie a line together. Training maximises the penalised likelihood by
gradient steps; decoding runs Viterbi over many lines of equal length at once.
"""

from __future__ import annotations

import re

import numpy as np

class _Marks(dict):
    """str.translate table: letters become X or x, digits 9, all else stays."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = "9" if char.isdigit() else "X" if char.isupper() else "x" if char.isalpha() else char
        return self[code]


_MARKS = _Marks()
_LETTER_RUN = re.compile(r"(X)X+|(x)x+")
_DIGIT_RUN = re.compile(r"9{5,}")
_ANY_RUN = re.compile(r"(.)\1+")
_EDGES = ".,:;!?()[]"


def marks_of(word: str) -> str:
    """The kinds of all characters of a word; letter runs count as one letter."""
    return _LETTER_RUN.sub(lambda m: m[1] or m[2], word.translate(_MARKS))


def features(marks: str, cue: str | None) -> list[str]:
    """The shape of a word, its outline without repetition, its digits, and its cue word.

    In a shape, over four digits count as 9+.
    """
    shape = _DIGIT_RUN.sub("9+", marks)
    digits = marks.count("9")
    found = [f"shape={shape}", f"outline={_ANY_RUN.sub(r'\1', shape.replace('9+', '9'))}",
             f"digits={min(digits, 8) if digits < 13 else 13}"]
    return found + ([f"cue={cue}"] if cue else [])


class ChainTagger:
    """Tags words; tag 0 means nothing of interest."""

    def __init__(self, tags: list[str], cues: frozenset[str], penalty: float = 0.02):
        self.tags, self.cues, self.penalty = tags, cues, penalty
        self.known: dict[str, int] = {}
        self.weights = np.zeros((0, 3, len(tags)))  # by feature; of the word, the one before, the one after
        self.steps = np.zeros((len(tags), len(tags)))
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[tuple[str, str | None], int] = {}
        self.table = np.zeros((0, 3, len(self.tags)), np.float32)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"rows": {}, "table": self.table[:0]}

    def _key(self, word: str) -> tuple[str, str | None]:
        plain = word.strip(_EDGES).lower()
        return marks_of(word), plain if plain in self.cues else None

    def word_scores(self, words: list[str]) -> np.ndarray:
        """For each word, what it adds to the tags of itself, of the next word and of the one before.

        Words of one shape share a remembered row.
        """
        if len(self.rows) > 200_000:
            self._forget()
        found = np.fromiter((self.rows.setdefault(self._key(w), len(self.rows)) for w in words), np.int64, len(words))
        if len(self.rows) > len(self.table):
            new = [self._score(*key) for key in list(self.rows)[len(self.table):]]
            self.table = np.concatenate([self.table, np.array(new, np.float32)])
        return self.table[found]

    def _score(self, marks: str, cue: str | None) -> np.ndarray:
        rows = [self.known[f] for f in features(marks, cue) if f in self.known]
        return self.weights[rows].sum(axis=0)

    def line_scores(self, words: list[str]) -> np.ndarray:
        """The score of every tag for every word of a line, neighbours included."""
        parts = self.word_scores(words)
        scores = parts[:, 0].copy()
        scores[1:] += parts[:-1, 1]
        scores[:-1] += parts[1:, 2]
        return scores

    def fit(self, lines: list[tuple[list[str], list[int]]], rounds: int = 120, rate: float = 0.3) -> ChainTagger:
        """Learn from (words, tags) by full gradients with adaptive step sizes."""
        rows = [[[self.known.setdefault(f, len(self.known)) for f in features(*self._key(w))] for w in words]
                for words, _ in lines]
        self.weights = np.zeros((len(self.known), 3, len(self.tags)))
        squares = [np.full_like(self.weights, 1e-8), np.full_like(self.steps, 1e-8)]
        for _ in range(rounds):
            gradients = [self.penalty * self.weights, self.penalty * self.steps]
            for found, (words, tags) in zip(rows, lines):
                self._add_gradient(found, np.array(tags), gradients)
            for value, gradient, square in zip((self.weights, self.steps), gradients, squares):
                square += gradient ** 2
                value -= rate * gradient / np.sqrt(square)
        self._forget()
        return self

    def _add_gradient(self, found: list[list[int]], tags: np.ndarray, gradients: list[np.ndarray]) -> None:
        n = len(found)
        parts = np.array([self.weights[f].sum(axis=0) for f in found])
        scores = parts[:, 0].copy()
        scores[1:] += parts[:-1, 1]
        scores[:-1] += parts[1:, 2]
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, n):
            ahead[t] = scores[t] + np.logaddexp.reduce(ahead[t - 1][:, None] + self.steps, axis=0)
        for t in range(n - 2, -1, -1):
            behind[t] = np.logaddexp.reduce(self.steps + (scores[t + 1] + behind[t + 1])[None], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        excess = np.exp(ahead + behind - total)
        excess[np.arange(n), tags] -= 1
        for t, rows in enumerate(found):
            gradients[0][rows, 0] += excess[t]
            if t + 1 < n:
                gradients[0][rows, 1] += excess[t + 1]
                pair = np.exp(ahead[t][:, None] + self.steps + (scores[t + 1] + behind[t + 1])[None] - total)
                pair[tags[t], tags[t + 1]] -= 1
                gradients[1] += pair
            if t:
                gradients[0][rows, 2] += excess[t - 1]

    def plain_margin(self) -> float:
        """If tag 0 leads by more than this at every word of a line, all of it is tag 0.

        A stretch of other tags gains at most this much per word from its
        transitions: those within it, or for its first word those in and out of it.
        """
        gain = self.steps - self.steps[0, 0]
        return float(max(gain[1:, 1:].max(), max(0.0, gain[0, 1:].max()) + max(0.0, gain[1:, 0].max()), 0.0))

    def decode(self, lines: list[np.ndarray]) -> list[np.ndarray]:
        """The best tags of each line of scores; lines of equal length are decoded together."""
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(lines)
        by_length: dict[int, list[int]] = {}
        for i, scores in enumerate(lines):
            by_length.setdefault(len(scores), []).append(i)
        for length, members in by_length.items():
            if not length:
                continue
            scores = np.stack([lines[i] for i in members])
            best, came = scores[:, 0], np.zeros((length, len(members), len(self.tags)), np.int8)
            for t in range(1, length):
                paths = best[:, :, None] + self.steps
                came[t] = paths.argmax(axis=1)
                best = paths.max(axis=1) + scores[:, t]
            tags = np.empty((len(members), length), np.int64)
            tags[:, -1] = best.argmax(axis=1)
            for t in range(length - 1, 0, -1):
                tags[:, t - 1] = came[t][np.arange(len(members)), tags[:, t]]
            for i, row in zip(members, tags):
                found[i] = row
        return found
