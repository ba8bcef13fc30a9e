"""Language of documents by which languages know their letter sequences.

Every language's typical n-grams are kept in a Bloom filter.  The filters of all
languages share their hash functions and are stored bit by bit side by side, so
one look-up returns the languages that know an n-gram.  A document's language is
the one that knows the largest share of its n-grams, less what its filter would
claim by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.arrow import text_chunks, with_text_column
from kestrel.session import checkpoint_root, ship_package

#: Letters of an n-gram; a word counts with one space before and after it.
SIZES = (3, 4, 5)
#: Labelled documents of each language that are learned from, chosen by a hash of their id.
SAMPLE_DOCUMENTS = 1_000
#: N-grams kept for each language: those most frequent in it.
LANGUAGE_GRAMS = 50_000
#: A language knows an n-gram if it uses it at least this often compared with the language that uses it most.
TYPICAL = 0.2
#: Positions of the filter (a power of two), each with one bit for every language, and look-ups for an n-gram.
POSITIONS, LOOKUPS = 1 << 21, 2
#: Characters handled at once; longer texts are taken in parts of this length.
PART_CHARS = 1 << 20

UNKNOWN = "und"
LANGUAGE = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _parts(texts: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Texts in groups of bounded length, each with the numbers of the texts; long ones are cut."""
    owners, group, size = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text), PART_CHARS):
            piece = text[at:at + PART_CHARS]
            owners.append(i)
            group.append(piece)
            size += len(piece)
            if size >= PART_CHARS:
                yield np.array(owners), group
                owners, group, size = [], [], 0
    if group:
        yield np.array(owners), group


def letter_grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all n-grams inside the words of ``texts``, with the number of the text each is from."""
    for owners, group in _parts(texts):
        lowered = [t.lower() for t in group]
        codes = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "replace"), np.uint32)
        owner = np.repeat(owners, [len(t) + 1 for t in lowered])
        owner = np.concatenate((owner[:1], owner))
        letter = _letters()[codes]
        keep = letter | np.concatenate(([True], letter[:-1]))  # one space after each word
        letter, owner = letter[keep], owner[keep]
        codes = np.where(letter, codes[keep], 32).astype(np.uint64)
        for n in SIZES:
            if len(codes) < n:
                continue
            last = len(codes) - n + 1
            inside = letter[1:last + 1].copy()
            hashed = np.full(last, n, np.uint64)
            for k in range(n):
                hashed = (hashed ^ codes[k:last + k]) * np.uint64(0x9E3779B97F4A7C15)
                hashed ^= hashed >> np.uint64(29)
                if 0 < k < n - 1:
                    inside &= letter[k:last + k]
            yield hashed[inside], owner[1:last + 1][inside]


def _places(grams: np.ndarray) -> list[np.ndarray]:
    bits = POSITIONS.bit_length() - 1
    return [(grams >> np.uint64(64 - bits * (k + 1))) & np.uint64(POSITIONS - 1) for k in range(LOOKUPS)]


@dataclass
class LanguageFilter:
    """Bloom filters of all languages, one bit each at every position; the commonest language first."""

    languages: list[str]
    bits: np.ndarray
    chance: np.ndarray

    @classmethod
    def of(cls, languages: list[str], grams: dict[str, np.ndarray]) -> LanguageFilter:
        bits = np.zeros((POSITIONS, (len(languages) + 7) // 8), np.uint8)
        filled = np.zeros(len(languages))
        for i, lang in enumerate(languages):
            for places in _places(grams.get(lang, np.zeros(0, np.uint64))):
                bits[places, i // 8] |= np.uint8(1 << i % 8)
            filled[i] = np.count_nonzero(bits[:, i // 8] & (1 << i % 8)) / POSITIONS
        return cls(languages, bits, filled ** LOOKUPS)

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """N-grams of each text, and the share of them that each language knows, corrected for chance."""
        known, total = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for grams, owner in letter_grams(texts):
            total += np.bincount(owner, minlength=len(texts))
            first, *others = _places(grams)
            found = self.bits[first]
            for places in others:
                found &= self.bits[places]
            for i in range(len(self.languages)):
                has = found[:, i // 8] & (1 << i % 8) != 0
                known[:, i] += np.bincount(owner[has], minlength=len(texts))
        share = known / np.maximum(total, 1)[:, None]
        return total, np.clip((share - self.chance) / (1 - self.chance), 0, 1)


def learn_languages(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageFilter:
    """Typical n-grams of every language named in ``labelled``.

    Learns from about ``SAMPLE_DOCUMENTS`` documents of each language, whole
    texts, chosen by a hash of their id.  Rows without a language or text are ignored.
    """
    ship_package(labelled.sparkSession)
    checkpoint_root(labelled.sparkSession)
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.xxhash64(doc_id).alias("place"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes, key=lambda name: (-sizes[name], name))
    if not languages:
        return LanguageFilter.of([], {})
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, SAMPLE_DOCUMENTS / sizes[name]))])
    chosen = rows.where(F.pmod("place", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    number = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                langs = np.array([number[name] for name in part.column("lang").to_pylist()])
                for grams, owner in letter_grams(part.column("text").to_pylist()):
                    for i in np.unique(langs[owner]):
                        found, n = np.unique(grams[langs[owner] == i], return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), i)), pa.array(found.view(np.int64)), pa.array(n)],
                                                         names=["lang", "gram", "n"])

    counts = (chosen.select("lang", "text").mapInArrow(count, "lang long, gram long, n long").groupBy("gram")
              .agg(*[F.sum(F.when(F.col("lang") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in number.values()])
              .checkpoint())
    return LanguageFilter.of(languages, _typical(counts, languages))


def _typical(counts: DataFrame, languages: list[str]) -> dict[str, np.ndarray]:
    """For each language, the n-grams that it uses about as often as any other does, the most frequent ones."""
    totals = counts.agg(*[F.sum(f"n{i}") for i in range(len(languages))]).first()
    rates = [F.col(f"n{i}") / F.lit(max(total or 0, 1)) for i, total in enumerate(totals)]
    most = F.array_max(F.array(*rates))
    found = {}
    for i, name in enumerate(languages):
        top = (counts.where((F.col(f"n{i}") > 0) & (rates[i] >= TYPICAL * most))
               .orderBy(F.col(f"n{i}").desc(), "gram").limit(LANGUAGE_GRAMS).select("gram"))
        found[name] = np.array([r["gram"] for r in top.collect()], np.int64).view(np.uint64)
    return found


def with_language(docs: DataFrame, languages: LanguageFilter, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct ``into``: the language of the whole text, and the share of its n-grams that it knows.

    A null text, or one without letters, gets the language ``und`` and score 0,
    and so does every text if no language was learned.  Ties, as for a text
    that no language knows, go to the language learned from most documents.  A
    column called ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def make():
        model = shared.value

        def predict(texts: list[str]) -> pa.Array:
            if not model.languages:
                return pa.array([{"lang": UNKNOWN, "score": 0.0}] * len(texts))
            total, shares = model.shares(texts)
            best = shares.argmax(axis=1)
            names = [model.languages[b] if n else UNKNOWN for b, n in zip(best, total)]
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(shares[np.arange(len(texts)), best])],
                                              names=LANGUAGE.names)
        return predict

    return with_text_column(docs, text, into, LANGUAGE, make)


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, by the CRC-32 of their id, that nothing is learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    known = learn_languages(docs.where(~is_held_out(F.col("doc_id"))))
    found = with_language(docs.select("doc_id", "text"), known)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score")
