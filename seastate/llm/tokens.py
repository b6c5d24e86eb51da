"""Tokenizer files on the executors.

Texts are cut into pieces at places where no token of the vocabulary can
cross, so a piece is encoded once per task however often it occurs.
The tokenizer's JSON (a few MB, a fixed file) is read where the job starts
and travels with the function, so executors need no copy of the file.
"""

import os
import re

import numpy as np

_CACHE_PIECES = 400_000  # pieces a task remembers before it starts afresh

# The control characters 1C to 1F are white space to Python, not to tokenizers.
_PYTHON_ONLY_SPACE = re.compile("[\x1c-\x1f]")
_SPACED = re.compile(r"\s*\S+|\s+")
# A word, or a run of ASCII punctuation, with the space before it; else all up
# to the next white space.  ' and _ stay with what follows them.
_WORDS = re.compile(
    r" ?[^\W\d_]++(?=[\s!-/:-@\[-^`{-~]|\Z)"
    r"| ?[!-&(-/:-@\[-^`{-~]++(?=[\sA-Za-z0-9]|\Z)"
    r"|\s*\S+|\s+"
)
_SPECIAL = "<|"  # how the strings of special tokens begin


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def load(spec: str):
    """The tokenizer that spec describes, on one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    t = Tokenizer.from_str(spec)
    t.no_truncation()
    t.no_padding()
    return t


def word_pieces(text: str) -> list[str]:
    """Cuts text where no token can reach across.

    The vocabularies' own patterns take white space with what follows it and
    keep letters, digits and punctuation apart, so the pieces' tokens are the
    text's.  Texts with the string of a special token are cut at white space.
    """
    if _PYTHON_ONLY_SPACE.search(text):
        return [text]
    return (_SPACED if _SPECIAL in text else _WORDS).findall(text)


def lower_ascii(text: str) -> str:
    """A-Z in lower case, for vocabularies that lower-case anyway: fewer
    different pieces.  Special tokens keep their case."""
    return text if _SPECIAL in text else text.encode().lower().decode()


def segments(text: str, most: int) -> list[str]:
    """Parts of a long text of about `most` characters, cut before a run of
    white space; a stretch without white space stays whole."""
    if len(text) <= most or _PYTHON_ONLY_SPACE.search(text):
        return [text]
    cuts, at = [0], most
    boundary = re.compile(r"(?<=\S)\s")
    while at < len(text) and (m := boundary.search(text, at)):
        cuts.append(m.start())
        at = m.start() + most
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class PieceCache:
    """What made(token ids) gives for each piece, remembered in `known`."""

    def __init__(self, spec: str, made):
        self.tokenizer, self.made, self.known = load(spec), made, {}

    def _learn_words(self, words: list[str]) -> bool:
        """Encodes pieces of a space and letters as one running text, in which
        each is a word of its own; False if the tokenizer sees it otherwise."""
        encoding = self.tokenizer.encode("".join(words), add_special_tokens=False)
        ids, word = np.array(encoding.ids, np.uint32), np.array(encoding.word_ids, np.float64)
        starts = np.flatnonzero(np.diff(word, prepend=-1.0))
        if len(starts) != len(words):
            return False
        self.known.update(zip(words, map(self.made, np.split(ids, starts[1:]))))
        return True

    def of(self, texts: list[list[str]]):
        """For each list of pieces, an iterator over what they give.  Pieces
        not yet known are encoded first."""
        if len(self.known) > _CACHE_PIECES:
            self.known.clear()
        new = list(set().union(*texts).difference(self.known))
        words = [p for p in new if p[0] == " " and p[1:].isalpha()]
        if words and self._learn_words(words):
            new = [p for p in new if p not in self.known]
        found = self.tokenizer.encode_batch(new, add_special_tokens=False)
        self.known.update(zip(new, (self.made(np.array(e.ids, np.uint32)) for e in found)))
        return (map(self.known.__getitem__, pieces) for pieces in texts)
