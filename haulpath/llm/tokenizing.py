"""Token ids of whole texts, with a word-level tokenizer of the `tokenizers` library.

Such a tokenizer drops white space and never joins characters across it, so the
ids of a text are those of its white-space separated chunks in order.  Each
Python worker keeps the ids of chunks it has met, because corpora repeat words.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulpath.llm.workers import in_parts, kept

#: Chunks kept per worker before the older half makes room: some 250 MB in all.
CACHED_CHUNKS = 500_000

#: Python splits at these control characters, the tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


BYTE_LETTERS = _byte_letters()


class ChunkIds(dict):
    """Ids of a chunk without white space, as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        super().__init__()
        self.earlier: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        steps = json.dumps([json.loads(definition).get(k) for k in ("normalizer", "pre_tokenizer")])
        self.lowers = '"Lowercase"' in steps and '"ByteLevel"' in steps

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED_CHUNKS:
            self.earlier = dict(self)
            self.clear()
        packed = self.earlier.get(chunk)
        if packed is None:
            ids = self.ids(chunk)
            packed = struct.pack(f"<{len(ids)}I", *ids)
        self[chunk] = packed
        return packed

    def ids(self, text: str) -> list[int]:
        body = text[:-1] if text[-1] in ".," else text
        # Below U+0250 letters need no normal form, and lower-case one by one.
        if self.lowers and body.isalpha() and max(body) < "ɐ":
            letters = body.lower()
            if letters.isalpha():
                found = [t.id for t in self.model.tokenize(letters.encode().decode("latin-1").translate(BYTE_LETTERS))]
                return found if body is text else found + [t.id for t in self.model.tokenize(text[-1])]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def packed(self, text: str) -> bytes:
        if _SEPARATORS.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        return b"".join(map(self.__getitem__, text.split()))


def loaded(definition: str) -> ChunkIds:
    """The tokenizer of this worker process for a definition in JSON."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    return kept(f"chunk ids {key}", lambda: ChunkIds(definition))


def token_ids(docs: DataFrame, tokenizer_file: str, end: bytes = b"") -> DataFrame:
    """One row per document: `doc_id` and `ids` (binary: little-endian unsigned
    32-bit ids), followed by `end`.

    Reads `doc_id` and `text`; a null text counts as empty.  `tokenizer_file`
    needs to be on the driver only."""
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = loaded(definition.value)
        for batch in in_parts(batches):
            ids = [chunks.packed(text) + end for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")
