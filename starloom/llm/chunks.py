"""Byte-level tokens, and texts cut before spaces, where no token crosses.

Byte-level and sentence-piece tokenizers put a space at the start of a token. A
text's tokens are therefore those of its chunks, one after the other, where a
chunk is a run of spaces and the letters up to the next space. Chunks repeat, so
work on tokens can be done once for each.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTE_VOCABULARY = "byte_bpe_50k.json"
#: How byte-level vocabularies of this kind split a text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CHUNKS_OF_A_TEXT = 500
_open: dict[str, "ByteTokenizer"] = {}

_spaced = re.compile(r" +[^ ]*").findall
# White space before a chunk that also starts, or is, white space: tokens could span both.
_spanning = re.compile(r"[^\S ] (?:\s|\Z)").search


def chunks_after_space(text: str) -> list[str]:
    """The chunks of a space and ``text``, each without its first space.

    A text that can't be cut (white space of several kinds in a row) is one chunk.
    """
    if _spanning(text):
        return [text]
    if "  " in text or text.startswith(" "):
        return [chunk[1:] for chunk in _spaced(" " + text)]
    return text.split(" ")


def distinct_chunks(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct chunks of spaces before ``texts``, as in ``chunks_after_space``.

    Returns them, the places in that list of all chunks of all texts, and how
    many chunks each text has.
    """
    odd = [k for k, text in enumerate(texts) if "  " in text or text.startswith(" ") or _spanning(text)]
    own = [chunks_after_space(texts[k]) for k in odd]
    split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
    sizes = np.diff(split.offsets.to_numpy())
    every = pa.concat_arrays([split.flatten(), pa.array([chunk for chunks in own for chunk in chunks], pa.large_string())])
    encoded = every.dictionary_encode()
    places = encoded.indices.to_numpy()
    if odd:
        parts = np.split(places[: sizes.sum()], np.cumsum(sizes)[:-1])
        low = int(sizes.sum())
        for k, chunks in zip(odd, own):
            parts[k] = places[low : low + len(chunks)]
            sizes[k], low = len(chunks), low + len(chunks)
        places = np.concatenate(parts)
    return encoded.dictionary.to_pylist(), places, sizes


def letters_of_bytes() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones as they are, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + k): byte for k, byte in enumerate(others)}


def in_one_text(chunk: str) -> bool:
    """Whether a chunk has the same tokens wherever it stands between other chunks."""
    return bool(chunk) and not chunk[0].isspace() and not chunk[-1].isspace()


def joined_chunks(chunks: list[str]) -> list[str]:
    """The chunks in texts of a few hundred, which is much faster to encode than one by one."""
    return [" " + " ".join(chunks[k : k + _CHUNKS_OF_A_TEXT]) for k in range(0, len(chunks), _CHUNKS_OF_A_TEXT)]


class ByteTokenizer:
    """The same ids as ``Tokenizer.encode`` gives for a byte-level vocabulary file, several times faster.

    Ids of such a vocabulary are in the order of its merges, so they serve as
    ranks for a tokenizer that merges bytes by rank.
    """

    def __init__(self, path: str, specials_are_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self._full = Tokenizer.from_file(path)
        self._full.encode_special_tokens = specials_are_text
        specials = {token.content: i for i, token in self._full.get_added_tokens_decoder().items()}
        letters = letters_of_bytes()
        ranks = {
            bytes(letters[c] for c in token): i for token, i in self._full.get_vocab().items() if token not in specials
        }
        #: The bytes of each id.
        self.tokens = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in specials.items()}
        self._fast = Encoding(
            os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks,
            special_tokens={} if specials_are_text else specials,
        )

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit numbers."""
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # Very long runs of white space are too much for its splitting.
            return np.asarray(self._full.encode(text, add_special_tokens=False).ids, np.uint32)


def byte_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer a Python worker and file."""
    if path not in _open:
        _open[path] = ByteTokenizer(path)
    return _open[path]
