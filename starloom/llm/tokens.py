"""Token ids of whole texts under a word-level vocabulary.

Such a vocabulary ignores case, drops white space and marks the last letter of
each word, and no token crosses two words. A text is therefore written anew, in
lower case and with one space after every word. That space is the mark, and a
tokenizer that merges bytes by rank does the rest. Array operations find the
words of many texts at once.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np

WORD_VOCABULARY = "word_bpe_49k.json"
_WORD_END = "</w>"
_SPACE, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)
#: Characters from here on are left to the vocabulary's own tokenizer.
_KNOWN_CHARACTERS = 0x20000
#: Endings that are a word of their own together with the apostrophe before them.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
_open: dict[str, "WordTokenizer"] = {}


def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """The lower case and the kind of each known character, and of one more for all others."""
    characters = [chr(code) for code in range(_KNOWN_CHARACTERS)]
    lower = np.array([ord(low) if len(low := c.lower()) == 1 else ord(c) for c in characters] + [_KNOWN_CHARACTERS], np.uint32)
    # Python may not know characters that the vocabulary's own tokenizer does.
    kinds = {"L": _LETTER, "N": _DIGIT, "Z": _SPACE, "Cn": _OTHER}
    kind = [kinds.get(own, kinds.get(own[0], _SIGN)) for own in map(unicodedata.category, characters)]
    for code in (*range(0x09, 0x0E), 0x85):
        kind[code] = _SPACE
    return lower, np.array([*kind, _OTHER], np.uint8)


class WordTokenizer:
    """Ids as little-endian unsigned 32-bit bytes, the same as ``Tokenizer.encode`` gives."""

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        from starloom.llm.chunks import letters_of_bytes

        self._full = Tokenizer.from_file(path)
        specials = {token.content for token in self._full.get_added_tokens_decoder().values()}
        letters, ranks = letters_of_bytes(), {}
        vocabulary = self._full.get_vocab()
        for token, i in vocabulary.items():
            if token not in specials:
                word = token.removesuffix(_WORD_END)
                ranks[bytes(letters[c] for c in word) + b" " * (word != token)] = i
        # The mark alone and the byte of a space never remain: the mark always joins the letter before it.
        ranks[b" "] = max(vocabulary.values()) + 1
        self._fast = Encoding(os.path.basename(path), pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self._lower, self._kind = _character_tables()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; the words of all the texts are found together."""
        composed = [
            (text if unicodedata.is_normalized("NFC", text) else unicodedata.normalize("NFC", text)).replace("\u0130", "i\u0307") + " "
            for text in texts
        ]
        words, first, other = self._words(composed)
        return [
            np.asarray(self._full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            if other[k] or "<|" in text  # the name of a special token, perhaps
            else self._fast.encode_to_numpy(words[first[k] : first[k + 1]]).astype("<u4", copy=False).tobytes()
            for k, text in enumerate(texts)
        ]

    def _words(self, texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
        """The words of ``texts``, each with a space after it, where each text's begin, and which texts hold other characters."""
        if not texts:
            return "", np.zeros(1, int), np.zeros(0, bool)
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        codes = self._lower[np.minimum(codes, _KNOWN_CHARACTERS)]
        kind = self._kind[codes]
        starts = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
        other = np.logical_or.reduceat(kind == _OTHER, starts[:-1])
        # The last character is a space, so every other one has a next.
        ends = np.zeros(len(kind), bool)
        ends[:-1] = (kind[:-1] != kind[1:]) | (kind[:-1] == _DIGIT)
        ends[kind == _SPACE] = False
        self._part_endings(codes, kind, ends)
        kept = np.flatnonzero(kind != _SPACE)
        after = np.cumsum(ends[kept])
        words = np.full(len(kept) + int(ends.sum()), ord(" "), "<u4")
        words[np.arange(len(kept)) + after - ends[kept]] = codes[kept]
        before = np.searchsorted(kept, starts)
        first = before + np.concatenate([[0], after])[before]
        return words.tobytes().decode("utf-32-le"), first, other

    @staticmethod
    def _part_endings(codes: np.ndarray, kind: np.ndarray, ends: np.ndarray) -> None:
        """Let words end after endings like ``'s``, and not after their apostrophe."""
        at = np.flatnonzero(codes == ord("'"))
        at = at[(at == 0) | (kind[at - 1] != _SIGN) | ends[at - 1]]
        for ending in _ENDINGS:
            found = at[at + len(ending) < len(codes)]
            for k, letter in enumerate(ending, 1):
                found = found[codes[found + k] == ord(letter)]
            ends[found] = False
            ends[found + len(ending)] = True


def in_slices(texts: list[str], most_chars: int = 1 << 20) -> Iterator[list[str]]:
    """Consecutive texts, about ``most_chars`` characters at a time (one text at least)."""
    part: list[str] = []
    size = 0
    for text in texts:
        if part and size + len(text) > most_chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def vocabulary_path(folder: str | None = None, name: str = WORD_VOCABULARY) -> str:
    """The vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer a Python worker and file."""
    if path not in _open:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _open[path] = WordTokenizer(path)
    return _open[path]
