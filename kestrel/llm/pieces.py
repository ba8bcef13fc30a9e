"""Encoding text with a merge-type SentencePiece vocabulary, and decoding it again.

A text falls into units: a run of spaces with the characters up to the next
space.  No piece crosses the end of a unit, so each distinct unit is merged
once and remembered.  Merging keeps an agenda of adjacent symbol pairs by
score.  The units of every Arrow batch that are new are also encoded by the
sentencepiece library, and the results must agree.
"""

from __future__ import annotations

import heapq
import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.arrow import with_text_column

#: SentencePiece's mark for a space.
SPACE = "▁"
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Units that a worker remembers before it starts anew, and the characters in them: without spaces, a unit may be a whole paragraph.
MEMORY, MEMORY_CHARS = 700_000, 10_000_000

ENCODED = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])


def model_bytes(path: str | None = None) -> bytes:
    """The model file, read on the driver and sent with the work; by default the 32,000-piece model in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class PieceEncoder:
    """Merges symbols by a vocabulary's scores."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        plain = [i for i in range(lib.get_piece_size())
                 if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        self.order = {piece: (-lib.get_score(i), i) for piece, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def merge(self, unit: str) -> list[str]:
        """The unit's pieces: the best-scored adjacent pair is joined first, the leftmost of equals, until none is in the vocabulary."""
        symbols, order = list(unit), self.order
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(order[pair][0], i, pair) for i in range(n - 1) if (pair := unit[i:i + 2]) in order]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            # An entry is out of date once either side has been merged otherwise.
            if j >= n or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j], after[i] = pair, "", after[j]
            if after[i] < n:
                before[after[i]] = i
                if (longer := pair + symbols[after[i]]) in order:
                    heapq.heappush(agenda, (order[longer][0], i, longer))
            if before[i] >= 0 and (longer := symbols[before[i]] + pair) in order:
                heapq.heappush(agenda, (order[longer][0], before[i], longer))
        return [s for s in symbols if s]

    def unit_ids(self, unit: str) -> list[int]:
        """A piece's id, or the ids of its bytes for a character outside the vocabulary."""
        out = []
        for piece in self.merge(unit):
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out.extend(self.bytes[b] for b in piece.encode("utf-8"))
        return out

    def learn(self, units: set[str]) -> None:
        """Merge units that haven't been met, and hold them against the library."""
        fresh = list(units.difference(self.known))
        if not fresh:
            return
        if len(self.known) + len(fresh) > MEMORY or self.chars + sum(map(len, fresh)) > MEMORY_CHARS:
            self.known.clear()
            self.chars, fresh = 0, list(units)
        self.chars += sum(map(len, fresh))
        # The library puts one space before each text, unless it is empty.
        expected_ids = self.library.encode([u[1:] for u in fresh])
        for unit, ids, expected in zip(fresh, map(self.unit_ids, fresh), expected_ids):
            if unit == SPACE:
                expected = [self.library.piece_to_id(SPACE)]
            if ids != expected:
                raise ValueError(f"the library encodes {unit!r} as {expected}, not {ids}")
            self.known[unit] = np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids with begin and end, as little-endian 32-bit integers."""
        split = [UNIT.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        self.learn(set().union(*split))
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        return [b"".join([begin, *map(self.known.__getitem__, units), end]) for units in split]

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", into: str = "pieces") -> DataFrame:
    """``docs`` with a struct ``into``: the token ids with begin and end, and the text decoded from them.

    ``ids`` holds little-endian 32-bit integers, as ``numpy.frombuffer(ids, "<u4")`` reads them.
    A null or empty text has the begin and end ids only and decodes to an empty text.
    """
    def make():
        encoder = PieceEncoder(model)

        def compute(texts: list[str]) -> pa.Array:
            encoded = encoder.encode(texts)
            decoded = [encoder.decode(ids) for ids in encoded]
            return pa.StructArray.from_arrays([pa.array(encoded, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"])
        return compute

    return with_text_column(docs, text, into, ENCODED, make)


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_pieces(docs, model_bytes())
    return encoded.select("doc_id", (F.length("pieces.ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("pieces.ids", 256).alias("ids_sha256"), F.sha2("pieces.decoded", 256).alias("decoded_sha256"))
