"""A linear-chain conditional random field that tags tokens as outside,
beginning or inside of a span.

A token's score is a sum over its own form, the words near it and its file, so
each distinct word's share is worked out once and looked up afterwards.
"""

import re
from collections import defaultdict
from itertools import islice
from zlib import crc32

import numpy as np

OUT, BEGIN, INSIDE = 0, 1, 2
TOKEN = re.compile(r"[\w+/=-]+|[^\w\s]")
NEAR = (0, -4, -3, -2, -1, 1)  # places whose words count, 0 being the token itself
PAD = ""  # stands before and after every text
N_FILES = 16  # kinds of files, see Words.file_kind
_SIGNS, _DIGIT = frozenset("=:{}[]<>;\"'"), re.compile(r"\d")
_FEATURES, _PER_WORD = 1 << 13, 8
_LONG = 1 << 20  # texts with more characters are read token by token


class _Kinds(dict):
    """Each character's kind, for str.translate."""

    def __missing__(self, code):
        c = chr(code)
        kind = self[code] = "9" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else "."
        return kind


_KINDS = _Kinds()
_KNOWN_LOOKS, _MOST_LOOKS = {}, 1 << 16


def _looks(kinds: str, different: int, hexadecimal: bool) -> list[int]:
    has, length = "".join(sorted(set(kinds))), min(len(kinds) // 4, 10)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    features = (has, length, (has, length), 4 * kinds.count("9") // max(len(kinds), 1), different, (hexadecimal, length), min(changes, 9))
    return [crc32(f"{k}:{f}".encode()) % _FEATURES for k, f in enumerate(features)]


def form(word: str) -> list[int]:
    """Numbers of a word's features: kinds, order and variety of its
    characters, its length, and the word itself if it is short."""
    kinds = word.translate(_KINDS)
    key = kinds, min(len(set(word)) // 3, 8), not word.strip("0123456789abcdef")
    looks = _KNOWN_LOOKS.get(key)
    if looks is None:
        if len(_KNOWN_LOOKS) > _MOST_LOOKS:
            _KNOWN_LOOKS.clear()
        looks = _KNOWN_LOOKS[key] = _looks(*key)
    short = word.lower() if len(word) <= 12 and "9" not in kinds else ""
    return [*looks, crc32(short.encode()) % _FEATURES]


class Words:
    """Numbers for words, PAD being 0; their features, and which of them hold a
    digit or are a single sign."""

    def __init__(self):
        self.codes = defaultdict()
        self.codes.default_factory = self.codes.__len__
        self.codes[PAD]
        self.forms = np.zeros((0, _PER_WORD), np.int64)
        self.digit = self.sign = np.zeros(0)

    def of(self, text: str) -> np.ndarray:
        tokens = TOKEN.findall(text) if len(text) < _LONG else (m[0] for m in TOKEN.finditer(text))
        return np.fromiter(map(self.codes.__getitem__, tokens), np.int64)

    def learn(self) -> np.ndarray:
        """Features of all words so far; a row per word."""
        new = list(islice(self.codes, len(self.forms), None))
        if new:
            self.forms = np.concatenate([self.forms, np.array([form(w) for w in new])])
            self.digit = np.concatenate([self.digit, [_DIGIT.search(w) is not None for w in new]])
            self.sign = np.concatenate([self.sign, [w in _SIGNS for w in new]])
        return self.forms

    def file_kind(self, codes: np.ndarray) -> int:
        """How rich a text is in numbers and in signs, four steps each."""
        if not len(codes):
            return 0
        step = lambda share: int(np.searchsorted([0.02, 0.1, 0.3], share, "right"))
        return 4 * step(self.digit[codes].mean()) + step(self.sign[codes].mean())


def shifted(codes: np.ndarray, by: int) -> np.ndarray:
    """The word `by` places on, for each token of the last axis."""
    out = np.zeros_like(codes)
    if by < 0:
        out[..., -by:] = codes[..., :by]
    elif by:
        out[..., :-by] = codes[..., by:]
    else:
        out[...] = codes
    return out


class Tagger:
    """Weights: per near place and feature, per kind of file, and between tags.
    OUT scores 0, so all but the last have columns for BEGIN and INSIDE only."""

    def __init__(self):
        self.near = np.zeros((len(NEAR), _FEATURES, 2))
        self.file = np.zeros((N_FILES, 2))
        self.pairs = np.zeros((3, 3))

    def tables(self, forms: np.ndarray) -> np.ndarray:
        """What each word adds at each near place."""
        return self.near[:, forms].sum(axis=2)

    def scores(self, codes: np.ndarray, tables: np.ndarray, files: np.ndarray) -> np.ndarray:
        return sum((t[shifted(codes, by)] for by, t in zip(NEAR, tables)), self.file[files])

    def fit(self, codes: np.ndarray, tags: np.ndarray, files: np.ndarray, forms: np.ndarray, rounds: int = 10, batch: int = 256, rate: float = 0.05, decay: float = 1e-5) -> None:
        """Maximises the likelihood of tags, both (windows, tokens), by gradient
        steps over batches of windows (Adam)."""
        weights = [self.near, self.file, self.pairs]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        chance, step = np.random.default_rng(3), 0
        for _ in range(rounds):
            for own in np.array_split(chance.permutation(len(codes)), -(-len(codes) // batch)):
                step += 1
                gradients = self._gradients(codes[own], tags[own], files[own], forms)
                for w, g, m, s in zip(weights, gradients, means, squares):
                    g = g / len(own) - decay * w
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w += rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)

    def _gradients(self, codes, tags, files, forms):
        n, length = codes.shape
        places = [forms[shifted(codes, by)] for by in NEAR]
        unary = np.zeros((n, length, 3))
        unary[:, :, 1:] = sum(self.near[k][p].sum(axis=2) for k, p in enumerate(places)) + self.file[files][:, None]
        onehot, edge = np.eye(3)[tags], np.broadcast_to(np.eye(3)[OUT], (n, 1, 3))
        around = np.concatenate([edge, onehot, edge], axis=1)
        expected, pairs = _expected(unary, self.pairs)
        error = (onehot - expected)[:, :, 1:].reshape(-1, 2)
        many = np.repeat(error, _PER_WORD, axis=0)
        near = np.stack([np.stack([np.bincount(p.ravel(), many[:, c], _FEATURES) for c in (0, 1)], axis=1) for p in places])
        file = np.stack([np.bincount(np.repeat(files, length), error[:, c], N_FILES) for c in (0, 1)], axis=1)
        return near, file, np.einsum("nti,ntj->ij", around[:, :-1], around[:, 1:]) - pairs

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest tags (Viterbi) of one sequence of tokens.

        Where both tags score below OUT by more than the tags beside it could
        ever make up for, the best sequence has OUT.  So only the stretches
        between such tokens need the recurrence, and the result is the same.
        """
        tags = np.zeros(len(scores), np.int8)
        open_ = np.flatnonzero(scores.max(axis=1, initial=-np.inf) >= -2 * np.ptp(self.pairs))
        for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1):
            if len(run):
                tags[run] = self._best(scores[run])
        return tags

    def _best(self, scores: np.ndarray) -> list[int]:
        """Viterbi over a stretch with OUT on both sides."""
        pairs, back = self.pairs.tolist(), []
        now = None
        for b, i in scores.tolist():
            before = [[now[p] + pairs[p][t] for p in range(3)] for t in range(3)] if now else [[pairs[OUT][t]] for t in range(3)]
            best = [max(x) for x in before]
            back.append([x.index(m) for x, m in zip(before, best)])
            now = [best[0], best[1] + b, best[2] + i]
        last = [s + pairs[t][OUT] for t, s in enumerate(now)]
        tags = [last.index(max(last))]
        for choice in reversed(back[1:]):
            tags.append(choice[tags[-1]])
        return tags[::-1]


def _expected(unary: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each tag at each token, and expected numbers of tag pairs,
    with OUT before and after each window (forward-backward)."""
    n, length, _ = unary.shape
    up, step = np.exp(unary - unary.max(axis=2, keepdims=True)), np.exp(pairs)
    ahead, behind = np.empty_like(up), np.empty_like(up)
    for t in range(length):
        x = up[:, t] * (ahead[:, t - 1] @ step if t else step[OUT])
        ahead[:, t] = x / x.sum(axis=1, keepdims=True)
    for t in reversed(range(length)):
        x = (behind[:, t + 1] * up[:, t + 1]) @ step.T if t + 1 < length else np.broadcast_to(step[:, OUT], (n, 3))
        behind[:, t] = x / x.sum(axis=1, keepdims=True)
    chance = ahead * behind
    chance /= chance.sum(axis=2, keepdims=True)
    both = ahead[:, :-1, :, None] * step * (up * behind)[:, 1:, None, :]
    both /= both.sum(axis=(2, 3), keepdims=True)
    total = both.sum(axis=(0, 1))
    total[OUT] += chance[:, 0].sum(axis=0)
    total[:, OUT] += chance[:, -1].sum(axis=0)
    return chance, total
