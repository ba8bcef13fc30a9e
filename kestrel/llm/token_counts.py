"""Token counts without tokenising, by a finite-state transducer compiled from the vocabulary.

Reading one more character changes the number of tokens of what was read so far
by a fixed amount in each state, so transitions carry that amount and a text's
count is their sum.  A long text is cut into chunks that are counted in
parallel.  What a chunk adds depends on the state in which it is entered only
up to its first space; chunks therefore compose, in order, to the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.arrow import text_chunks, with_text_column
from kestrel.llm.pieces import SPACE, UNIT, PieceEncoder, model_bytes
from kestrel.session import ship_package

#: Code points of a text that one task counts at a time.
CHUNK_CHARS = 1_000_000
#: Transitions and units that a worker remembers before it starts anew.
MAX_TRANSITIONS, MAX_UNITS = 1_000_000, 700_000
#: Longer units, as in languages without spaces, are counted but not remembered.
MAX_UNIT_CHARS = 50


class CountingTransducer:
    """Deterministic over characters; states and transitions are compiled when first needed.

    A state lists the places where a token could begin that later characters
    may still complete: the characters read since, the token that ends there,
    and how many fewer or more tokens the text had at that place than now.
    """

    def __init__(self, encoder: PieceEncoder):
        self.encoder = encoder
        self.pieces = encoder.order
        self.beginnings = {piece[:k] for piece in self.pieces for k in range(1, len(piece))}
        self.joints = {piece[k:k + 2] for piece in self.pieces for k in range(len(piece) - 1)}
        self.adjacent: dict[tuple[str, str], bool] = {}
        self.units: dict[str, int] = {}
        self._restart()

    def _restart(self) -> None:
        start = (("", "", 0),)
        self.states, self.numbers, self.moves, self.compiled = [start], {start: 0}, [{}], 0

    def _stand_together(self, left: str, right: str) -> bool:
        """Whether merging leaves the two tokens as they are when they follow each other."""
        key = (left, right)
        if key not in self.adjacent:
            if len(self.adjacent) > MAX_TRANSITIONS:
                self.adjacent.clear()
            self.adjacent[key] = self.encoder.merge(left + right) == [t for t in key if t]
        return self.adjacent[key]

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        if self.compiled > MAX_TRANSITIONS:
            kept = self.states[state]
            self._restart()
            state = self._number(kept)
        places = []
        for read, token, count in self.states[state]:
            if not read and token and token[-1] + char not in self.joints:
                token = ""  # no piece spans this place, so the token before it has no influence
            places.append((read + char, token, count))
        last, change = next(
            (read, count + (1 if read in self.pieces else len(read.encode("utf-8"))))
            for read, token, count in places
            if (read in self.pieces or len(read) == 1) and self._stand_together(token, read))
        following = tuple((read, token, count - change) for read, token, count in places if read in self.beginnings)
        move = (self._number((*following, ("", last, 0))), change)
        self.moves[state][char] = move
        self.compiled += 1
        return move

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
        return self.numbers[state]

    def unit(self, unit: str) -> int:
        state = total = 0
        for char in unit:
            move = self.moves[state].get(char) or self._compile(state, char)
            state, change = move
            total += change
        return total

    def count(self, units: list[str]) -> int:
        """Tokens of consecutive units; short ones are counted once and remembered."""
        known = self.units
        long = [u for u in units if len(u) > MAX_UNIT_CHARS]
        if long:
            return sum(map(self.unit, long)) + self.count([u for u in units if len(u) <= MAX_UNIT_CHARS])
        for new in set(units).difference(known):
            if len(known) > MAX_UNITS:
                known.clear()
                return sum(map(self.unit, units))
            known[new] = self.unit(new)
        return sum(map(known.__getitem__, units))


def chunk_effect(counter: CountingTransducer, text: str, first: bool, last: bool) -> tuple[int, str]:
    """What a chunk adds to the texts around it: tokens inside, and the open ends in order.

    The first and last units may go on in the neighbouring chunks.  Each open
    end but the first begins with a space, so the open ends of all chunks,
    one after another, are again a text that can be counted.
    """
    text = text.replace(" ", SPACE)
    units = UNIT.findall(SPACE + text if first and text else text)
    head = "" if first or not units else units.pop(0)
    tail = "" if last or not units else units.pop()
    return counter.count(units), head + tail


def count_tokens(docs: DataFrame, model: bytes, keep: list[str], text: str = "text", into: str = "n_tokens") -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``into``: the tokens of each row's text, without begin and end.

    A null or empty text has none.  Repeated rows are counted each for itself.
    """
    ship_package(docs.sparkSession)
    last = F.greatest(F.ceil(F.length("_text") / CHUNK_CHARS), F.lit(1)).cast("int") - 1
    chunks = F.transform(F.sequence(F.lit(0), last), lambda p: F.substr("_text", p * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS)))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), F.coalesce(text, F.lit("")).alias("_text"),
                       F.monotonically_increasing_id().alias("row"))
    parts = rows.select("kept", "row", last.alias("last"), F.posexplode(chunks).alias("pos", "text"))

    def effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = CountingTransducer(PieceEncoder(model))
        for batch in batches:
            for part in text_chunks(batch, "text"):
                texts, places, ends = (part.column(c).to_pylist() for c in ("text", "pos", "last"))
                found = [chunk_effect(counter, t, p == 0, p == end) for t, p, end in zip(texts, places, ends)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("kept"), part.column("row"), part.column("pos"), pa.array([n for n, _ in found], pa.int64()),
                     pa.array([x for _, x in found], pa.string())], ["kept", "row", "pos", "inside", "open"])

    kind = rows.schema["kept"].dataType.simpleString()
    counted = parts.mapInArrow(effects, f"kept {kind}, row long, pos int, inside long, open string")
    texts = counted.groupBy("row").agg(
        F.min_by("kept", "pos").alias("kept"), F.sum("inside").alias("inside"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "open"))), lambda x: x["open"]), "").alias("open"))

    def make():
        counter = CountingTransducer(PieceEncoder(model))
        return lambda opens: pa.array([counter.count(UNIT.findall(x)) for x in opens], pa.int64())

    whole = with_text_column(texts, "open", "between", T.LongType(), make)
    return whole.select("kept.*", (F.col("inside") + F.col("between")).alias(into))


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (count_tokens(docs, model_bytes(), ["doc_id", "n_bytes"])
            .withColumn("over_limit", F.col("n_tokens") > limit))
