"""Byte-level BPE encoding by guess and check, and decoding.

BPE merges the pair of lowest rank again and again, which is slow in Python.
Taking the longest token that fits, from left to right, is fast and mostly
gives the same tokens.  A guess is right exactly if no two neighbours in it
would have merged on the way, which numpy checks for all words of a batch at
once.  Only words that fail are merged pair by pair.
"""

from __future__ import annotations

import hashlib
import json
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulpath.llm.tokenizing import BYTE_LETTERS

#: The split of byte-level BPE: contractions, then letters, digits or signs with a leading space, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: White space beside white space: there a split at spaces would differ from `WORDS`.
_RUNS = regex.compile(r"\s\s|^\s|\s$")

#: Pieces of text kept per worker before the older half makes room: some 200 MB in all.
CACHED_PIECES = 400_000

_NEVER = np.iinfo(np.int64).max


class TokenBytes:
    """The bytes of each token of a `tokenizers` definition in JSON."""

    def __init__(self, definition: str):
        self.parts = json.loads(definition)
        of_letter = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        self.bytes_of = {i: bytes(of_letter[c] for c in t) for t, i in self.parts["model"]["vocab"].items() if all(c in of_letter for c in t)}
        self.special = {t["content"]: t["id"] for t in self.parts.get("added_tokens") or []}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


class ByteBpe(TokenBytes):
    """Vocabulary and merges, to encode with."""

    def __init__(self, definition: str):
        super().__init__(definition)
        model, special = self.parts.pop("model"), self.special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        ids = {self.bytes_of[i]: i for t, i in model["vocab"].items() if t not in special}
        size = max(self.bytes_of) + 1
        self.rank, self.left, self.right = np.full(size, -1, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
        pairs: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = (model["vocab"][t] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            made = ids[self.bytes_of[a] + self.bytes_of[b]]
            pairs[a * size + b] = rank, made
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, a, b
        self.size, self.pair_keys = size, np.array(sorted(pairs), np.int64)
        self.pair_ranks, self.pair_made = np.array([pairs[k] for k in sorted(pairs)], np.int64).reshape(-1, 2).T
        # A token that BPE never makes from its own bytes must not be guessed.
        made = np.flatnonzero(self.rank >= 0)
        whole = self.compatible(self.left[made], self.right[made], self.rank[made])
        unmade = set(made[~whole].tolist())
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        self.guessed = {b: i for b, i in ids.items() if i not in unmade}
        self.longest: dict[bytes, int] = {}
        for token in self.guessed:
            self.longest[token[:4]] = max(len(token), self.longest.get(token[:4], 3))
        self.pieces: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether tokens `a` and `b` stay apart side by side; of each pair.

        Undoes the merges of both, latest first.  The two parts that touch at
        the seam must at no time have been the pair to merge next.  `until`:
        the rank from which on the two no longer matter."""
        a, b = a.copy(), b.copy()
        ends_a = np.full(len(a), _NEVER) if until is None else until.copy()
        ends_b, apart, open_ = ends_a.copy(), np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            rank, _ = self._ranks(x, y)
            merged = (rank < ends_a[open_]) & (rank <= ends_b[open_])
            apart[open_[merged]] = False
            rank_x, rank_y = self.rank[x], self.rank[y]
            on = ~merged & ((rank_x >= 0) | (rank_y >= 0))
            first = on & (rank_x > rank_y)
            second = on & ~first
            a[open_[first]], ends_a[open_[first]] = self.right[x[first]], rank_x[first]
            b[open_[second]], ends_b[open_[second]] = self.left[y[second]], rank_y[second]
            open_ = open_[on]
        return apart

    def guess(self, word: bytes) -> list[int]:
        found, at, get, longest = [], 0, self.guessed.get, self.longest.get
        while at < len(word):
            end = min(len(word), at + longest(word[at : at + 4], 3))
            while (token := get(word[at:end])) is None and end > at + 1:
                end -= 1
            found.append(int(self.byte_ids[word[at]]) if token is None else token)
            at = end
        return found

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the merge of each pair, or _NEVER, and its place in `pair_made`."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], _NEVER), at

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """BPE by definition: in each word the pair of the lowest rank merges
        first, from left to right.  All words take their next step together."""
        done: list[list[int]] = [[] for _ in words]
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        while len(ids):
            last = np.append(owner[1:] != owner[:-1], True)
            rank, at = self._ranks(ids, np.append(ids[1:], 0))
            rank[last] = _NEVER
            starts = np.flatnonzero(np.append(True, last[:-1]))
            lowest = np.minimum.reduceat(rank, starts)
            ended = lowest == _NEVER
            sizes = np.diff(np.append(starts, len(ids)))
            for word, start, size in zip(owner[starts[ended]].tolist(), starts[ended].tolist(), sizes[ended].tolist()):
                done[word] = ids[start : start + size].tolist()
            merged = (rank == np.repeat(lowest, sizes)) & (rank < _NEVER)
            # In a run such as "aaa" every second pair merges.
            place = np.arange(len(ids))
            before = np.maximum.accumulate(np.where(merged, -1, place))
            merged &= (place - before) % 2 == 1
            ids[merged] = self.pair_made[at[merged]]
            keep = ~np.append(False, merged[:-1]) & ~np.repeat(ended, sizes)
            ids, owner = ids[keep], owner[keep]
        return done

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        guesses = [self.guess(w) for w in words]
        flat = np.array([i for g in guesses for i in g], np.int64)
        owner = np.repeat(np.arange(len(words)), [len(g) for g in guesses])
        inside = owner[:-1] == owner[1:]
        apart = self.compatible(flat[:-1][inside], flat[1:][inside])
        failed = np.unique(owner[:-1][inside][~apart]).tolist()
        for word, ids in zip(failed, self.merge([words[i] for i in failed])):
            guesses[word] = ids
        return guesses

    def _learn(self, new: list[str]) -> None:
        """Encode pieces of text and keep their packed ids."""
        split = [WORDS.findall(piece) for piece in new]
        words = list({w for found in split for w in found})
        ids = {w: struct.pack(f"<{len(i)}I", *i) for w, i in zip(words, self.encode_words([w.encode() for w in words]))} if words else {}
        for piece, found in zip(new, split):
            self.pieces[piece] = b"".join(map(ids.__getitem__, found))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        cut: list[list[str]] = []
        for text in texts:
            parts = self.special_split.split(text) if self.special_split and any(s in text for s in self.special) else [text]
            units: list[str] = []
            for part in parts:
                if part in self.special:
                    units.append(part)
                elif _RUNS.search(part):
                    units += WORDS.findall(part)
                elif part:
                    first, *rest = part.split(" ")
                    units.append(first)
                    units += [" " + r for r in rest]
            cut.append(units)
        if len(self.pieces) > CACHED_PIECES:
            self.earlier, self.pieces = self.pieces, {}
        for content, i in self.special.items():
            self.pieces[content] = struct.pack("<I", i)
        new = set().union(*cut).difference(self.pieces)
        again = new.intersection(self.earlier)
        self.pieces.update(zip(again, map(self.earlier.__getitem__, again)))
        self._learn(list(new - again))
        return [b"".join(map(self.pieces.__getitem__, units)) for units in cut]


_LOADED: dict[tuple[type, str], TokenBytes] = {}


def loaded(kind: type, definition: str) -> TokenBytes:
    """The vocabulary of this worker process for a definition in JSON."""
    key = kind, hashlib.sha256(definition.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = kind(definition)
    return _LOADED[key]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in small portions, so that little text is held as Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield batch.slice(at, 256)


def _definition(frame: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as source:
        return frame.sparkSession.sparkContext.broadcast(source.read())


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """`doc_id` and `ids` (binary: little-endian unsigned 32-bit) of each text.

    A null text counts as empty and gives no ids.  The strings of special
    tokens in a text become those tokens."""
    definition = _definition(docs, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(ByteBpe, definition.value)
        for part in _parts(batches):
            ids = pa.array(bpe.encode(part.column(1).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """`doc_id`, `ids` and the `text` that the ids stand for, special tokens included."""
    definition = _definition(tokens, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = loaded(TokenBytes, definition.value)
        for part in _parts(batches):
            texts = [tokens_of.decode(ids) for ids in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    rows = tokens.select("doc_id", "ids")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, text string")
