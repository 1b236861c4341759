"""Cuts texts at spaces into pieces that a tokenizer can encode one by one.

Byte-level tokenizers split a text with a pattern whose matches hold a space
only before a word or inside a run of white space.  A cut in front of a space
that is followed by anything but white space therefore never cuts a match, and
each distinct piece needs encoding once.  Rows where a space precedes more
white space are left whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOOSE = r"^($|[\x09-\x0D\x1C-\x20\x{85}\pZ])"  # nothing or white space after a space

LONGEST = 64  # characters of a string worth remembering

Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class Memory(dict):
    """Recently used strings and their ids, in two generations of bounded size.

    ``age`` makes the entries old once there are ``most``; ``old`` brings one back.
    """

    def __init__(self, most: int):
        super().__init__()
        self._most, self._previous = most, {}

    def age(self) -> None:
        if len(self) > self._most:
            self._previous = dict(self)
            self.clear()

    def old(self, string: str) -> bytes | None:
        ids = self._previous.get(string)
        if ids is not None:
            self[string] = ids
        return ids


class PieceEncoder:
    """Encodes columns of texts to token ids through a bounded table of pieces.

    ``encode`` turns a list of strings into (ids of all strings, ids in each).
    ``encode_words`` does the same for strings that start with their only space.
    ``most`` bounds how many pieces are remembered; those used last stay.
    """

    def __init__(self, encode: Encode, encode_words: Encode | None = None, most: int = 600_000):
        self._encode, self._encode_words, self._most = encode, encode_words or encode, most
        self._words = pa.array([], pa.large_string())
        self._ids, self._sizes, self._used = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._calls = 0

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the table holds each of the distinct ``words``, after adding the new ones."""
        self._calls += 1
        if len(self._words) > self._most:
            self._forget()
        places = pc.fill_null(pc.index_in(words, value_set=self._words), -1).to_numpy().astype(np.int64)
        new = places < 0
        places[new] = len(self._words) + np.arange(np.count_nonzero(new))
        added = words.filter(pa.array(new))
        ids, sizes = self._encode_words([f" {word}" for word in added.to_pylist()])
        self._words = pa.concat_arrays([self._words, added])
        self._ids, self._sizes = np.concatenate([self._ids, ids]), np.concatenate([self._sizes, sizes])
        self._used = np.concatenate([self._used, np.zeros(len(added), np.int64)])
        self._used[places] = self._calls
        return places

    def _forget(self) -> None:
        """Halves the table: the pieces used last stay, unless they are long."""
        stay = np.sort(np.argpartition(-self._used, self._most // 2)[: self._most // 2])
        stay = stay[pc.binary_length(self._words.take(pa.array(stay))).to_numpy() <= LONGEST]
        self._ids, _ = gathered(self._ids, np.cumsum(self._sizes) - self._sizes, self._sizes, stay)
        self._words, self._sizes, self._used = self._words.take(pa.array(stay)), self._sizes[stay], self._used[stay]

    def column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all rows, bounds): row i has ``ids[bounds[i]:bounds[i + 1]]``."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        parts = pc.split_pattern(texts, " ")
        bounds = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        coded = parts.flatten().dictionary_encode()
        codes, pieces, firsts = coded.indices.to_numpy(), coded.dictionary, bounds[:-1]

        # A row's first piece has no space before it; a row with a loose space is one piece.
        loose = pc.match_substring_regex(pieces, _LOOSE).to_numpy(zero_copy_only=False)[codes]
        loose[firsts] = False
        whole = np.unique(np.searchsorted(bounds, np.flatnonzero(loose), side="right") - 1)
        heads = pieces.take(pa.array(codes[firsts])).to_pylist()
        keep = np.ones(len(codes), dtype=bool)
        for row in whole:
            heads[row] = texts[int(row)].as_py()
            keep[bounds[row] + 1 : bounds[row + 1]] = False
        in_words = keep.copy()
        in_words[firsts] = False
        used = np.zeros(len(pieces), dtype=bool)
        used[codes[in_words]] = True
        places = np.zeros(len(pieces), dtype=np.int64)
        places[used] = self._places(pieces.filter(pa.array(used)))

        head_ids, head_sizes = self._encode(heads)
        table = places[codes]
        table[firsts] = len(self._sizes) + np.arange(len(heads))
        sizes = np.concatenate([self._sizes, head_sizes])
        ids, ends = gathered(np.concatenate([self._ids, head_ids]), np.cumsum(sizes) - sizes, sizes, table[keep])
        return ids, ends[np.concatenate([[0], np.cumsum(keep)])[bounds]]


def joined(ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all strings, ids in each) from little-endian int32 ids of every string."""
    return np.frombuffer(b"".join(ids), dtype="<i4"), np.fromiter(map(len, ids), np.int64, len(ids)) // 4


def gathered(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries ``codes`` of a table of runs in ``flat``, joined, and their running ends."""
    lengths = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return flat[np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], lengths)], ends
