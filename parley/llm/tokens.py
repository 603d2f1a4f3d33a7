"""Token ids and token counts under public tokenizer files.

Counts need one tokenizer call per distinct unit (see ``units``): byte-level and
word-end BPE never form a token across the start of a run of ASCII white space
that follows a visible character, so a text has the tokens of its units.
Unicode white space next to ASCII white space would form one run; texts that
hold such a pair are encoded whole.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .units import split_units

# White space beyond ASCII, as UTF-8, directly before ASCII white space.
_WIDE_SPACE = "[\u0085   -     　]"
_MIXED_RUN = _WIDE_SPACE + "[ \t\n\x0b\x0c\r]"


def load_tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_of_letter() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte, reversed.

    Visible Latin-1 characters stand for themselves, the others are numbered from 256.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """Token ids under a byte-level BPE file, by tiktoken, which is several times faster.

    tiktoken merges the pair with the lowest id first, so the file's merges must
    be numbered in their order; a file without that property is refused.
    """

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        merges = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in content["model"]["merges"]]
        if content["pre_tokenizer"]["type"] != "ByteLevel" or merges != sorted(merges):
            raise ValueError(f"{path} is not a byte-level BPE file with merges in order")
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        byte = _byte_of_letter()
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.size = 1 + max([*ranks.values(), *special.values()])
        self.encoding = tiktoken.Encoding("file", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")


class TokenMemo:
    """Counts tokens and remembers the counts of up to ``keep`` distinct units."""

    def __init__(self, path: str, keep: int = 2_000_000):
        self.tokenizer = load_tokenizer(path)
        self.keep = keep
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.binary())
        self.sizes = np.zeros(0, np.int32)

    def _count(self, texts: list[str]) -> list[int]:
        found = []
        for begin in range(0, len(texts), 20_000):
            found += map(len, self.tokenizer.encode_batch_fast(texts[begin:begin + 20_000], add_special_tokens=False))
        return found

    def _unit_sizes(self, vocabulary: pa.Array) -> np.ndarray:
        """The token count of each distinct unit; new ones are encoded."""
        rows = pc.index_in(vocabulary, value_set=self.known)
        if rows.null_count:
            if len(self.known) + rows.null_count > self.keep:
                self._forget()
                rows = pa.nulls(len(vocabulary), pa.int32())
            missing = pc.is_null(rows)
            new = vocabulary.filter(missing)
            out = rows.fill_null(-1).to_numpy().copy()
            out[missing.to_numpy(zero_copy_only=False)] = np.arange(len(self.known), len(self.known) + len(new))
            self.sizes = np.concatenate([self.sizes, np.array(self._count(new.cast(pa.string()).to_pylist()), np.int32)])
            self.known = pa.concat_arrays([self.known, new])
            return self.sizes[out]
        return self.sizes[rows.to_numpy()]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        units = split_units(texts)
        sizes = self._unit_sizes(units.vocabulary)[units.codes]
        counts = np.diff(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[units.first])
        for i in self._mixed(texts):
            counts[i] = self._count([texts[i].as_py()])[0]
        return counts

    @staticmethod
    def _mixed(texts: pa.Array) -> list[int]:
        found = pc.match_substring_regex(texts.cast(pa.string()), _re2(_MIXED_RUN))
        return np.flatnonzero(found.fill_null(False).to_numpy(zero_copy_only=False)).tolist()


def _re2(pattern: str) -> str:
    """The pattern with characters beyond ASCII written as RE2 escapes."""
    return re.sub(r"[^\x00-\x7f]", lambda m: rf"\x{{{ord(m[0]):x}}}", pattern)


@functools.lru_cache(maxsize=2)
def shared_memo(path: str) -> TokenMemo:
    """One memo per Python worker and tokenizer, kept between tasks."""
    return TokenMemo(path)


@functools.lru_cache(maxsize=2)
def shared_byte_tokens(path: str) -> ByteTokens:
    return ByteTokens(path)
