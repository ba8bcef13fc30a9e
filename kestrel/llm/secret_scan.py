"""Finding credentials in documents, by their form and by their randomness."""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.arrow import with_text_column

#: Forms of secrets: pattern, the group whose length counts, and the least length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
KINDS = (*FORMS, "entropy")

#: Character classes of candidates, narrowest first: members, window length, and bits a character from which a window counts as random.
CLASSES = (
    (frozenset("0123456789abcdef"), 24, 3.2),
    (frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 20, 3.7),
    (frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-"), 24, 4.0),
)
CANDIDATE = re.compile(r"[A-Za-z0-9+/=_-]{20,}")
#: Harmless strings that look random: plain words and word lists, numbers, UUIDs, and keys published as examples.
ALLOWED = re.compile(r"[A-Za-z_/=+-]+|[0-9_/=+-]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|.*EXAMPLE.*")
#: Lower-case words with numbers are harmless too, if their letters are long enough runs to be words and can be spoken.
NUMBERED = re.compile(r"(?:/?[a-z]++[0-9]{0,4}+[-_/=]?+)++")
LETTER_RUN = re.compile(r"[a-z]+")
WORD_CHARS = 4
UNSPEAKABLE = re.compile(r"[bcdfghjklmnpqrstvwxz]{5}")

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def is_harmless(candidate: str) -> bool:
    """Whether a string consists of words and numbers or is known not to be a key."""
    if ALLOWED.fullmatch(candidate):
        return True
    if not NUMBERED.fullmatch(candidate) or UNSPEAKABLE.search(candidate):
        return False
    runs = LETTER_RUN.findall(candidate)
    return sum(map(len, runs)) >= WORD_CHARS * len(runs)


def random_part(candidate: str) -> tuple[int, int] | None:
    """From the first to the last window whose Shannon entropy reaches its class's bound.

    Character counts are updated as the window slides, so each step costs the same.
    """
    members = set(candidate)
    size, bound = next(((n, bits) for chars, n, bits in CLASSES if members <= chars), (0, 0))
    if not size or len(candidate) < size:
        return None
    weigh = [0.0, *(c * math.log2(c) for c in range(1, size + 1))]
    counts, total, first, last = dict.fromkeys(members, 0), 0.0, None, None
    for i, c in enumerate(candidate):
        counts[c] += 1
        total += weigh[counts[c]] - weigh[counts[c] - 1]
        if i >= size:
            gone = candidate[i - size]
            counts[gone] -= 1
            total += weigh[counts[gone]] - weigh[counts[gone] + 1]
        if i >= size - 1 and math.log2(size) - total / size >= bound:
            first, last = i - size + 1 if first is None else first, i + 1
    return None if first is None else (first, last)


def find_secrets(text: str) -> list[dict]:
    """Spans of secrets in ``text``, by start and kind."""
    found = [(m.start(), KINDS.index(kind), m.end()) for kind, (form, group, least) in FORMS.items()
             for m in form.finditer(text) if m.end(group) - m.start(group) >= least]
    known = list(found)
    for m in CANDIDATE.finditer(text):
        if is_harmless(m[0]):
            continue
        part = random_part(m[0])
        if part:
            start, end = m.start() + part[0], m.start() + part[1]
            if not any(s < end and start < e for s, _, e in known):
                found.append((start, KINDS.index("entropy"), end))
    return [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(found)]


def scan_for_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with ``into``: an array of (kind, start, end) in code points, end exclusive.

    ``assign``, ``access`` and ``hex`` are forms; ``entropy`` marks other
    random-looking strings that touch none of them.  A null or empty text has none.
    """
    return with_text_column(docs, text, into, SPANS,
                            lambda: lambda texts: pa.array([find_secrets(t) for t in texts], SPANS_ARROW))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, how many secrets of each form it has, and where all of them are."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = scan_for_secrets(docs)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, FORMS),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
