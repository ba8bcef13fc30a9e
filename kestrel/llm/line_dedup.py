"""Removing lines that repeat, up to a few edits, across documents.

Equal lines are found by their hashes, however short.  Lines of ``EDIT_CHARS``
characters or more may also differ, by one edit for each ``EDIT_CHARS`` of the
shorter line and ``MAX_EDITS`` at most.  For these, each line is cut into one
segment more than the edits: two such lines have at least one whole segment in
common, at nearly the same place.  Segments and the
substrings that could match them are indexed together with their length and
number.  Lines that meet in the index and have like letters are compared by a
banded bit-parallel edit distance, and of each close pair the later line goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.joins import broadcast_if_small
from kestrel.llm.quality import let
from kestrel.session import checkpoint_root

#: Edits up to which lines count as the same.
MAX_EDITS = 2
#: Characters of a line for each edit that it may differ by; shorter lines must be equal.
EDIT_CHARS = 20
#: Lines without a letter or digit, such as blank ones, rules and lone brackets, are layout and always stay.
WORDED = r"[\p{L}\p{N}]"
#: Letters whose counts tell unlike lines apart before they are compared.
LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: A line is frequent if it makes up more than this share of all lines, so there are few of them at any size.
FREQUENT_SHARE = 1e-5


def edits_within(a: Column, b: Column, limit: int = MAX_EDITS) -> Column:
    """Whether the edit distance of two strings is at most ``limit``.

    The distance matrix is read column by column, one for each character of
    ``b``.  Only the 2 * limit + 1 cells around the diagonal are held: as bits
    that say where a cell is one more (``up``) or one less (``down``) than the
    cell above it.
    """
    width = 2 * limit + 1
    full = (1 << width) - 1
    bits = lambda value: F.lit(value).cast("long")
    inverse = lambda x: x.bitwiseXOR(bits(full))
    bit = lambda x, place: F.getbit(x, place).cast("int")

    def match(chars: Column, at: Column, char: Column) -> Column:
        """The cells of the band in whose row ``a`` has this character."""
        here = lambda k: (at + k >= limit) & (F.get(chars, F.greatest(at + (k - limit), F.lit(0))) == char)
        return sum((F.when(here(k), bits(1 << k)).otherwise(bits(0)) for k in range(width)), bits(0))

    def advance(chars: Column, state: Column, char: Column) -> Column:
        at, up, down = state["at"], state["up"], state["down"]

        def move(diagonal: Column) -> Column:
            """``diagonal`` marks cells that equal their upper left neighbour."""
            more, less = down.bitwiseOR(inverse(diagonal.bitwiseOR(up))), diagonal.bitwiseAND(up)
            # Down the diagonal to the last row, then along that row, which lies one bit lower each time.
            past = at - (F.length(a) - limit)
            row = F.greatest(F.lit(0), width - 2 - past)
            cost = F.when(past < 0, 1 - bit(diagonal, F.lit(width - 1))).otherwise(bit(more, row) - bit(less, row))
            next_row = F.shiftrightunsigned(diagonal, 1)
            return F.struct((at + 1).alias("at"), less.bitwiseOR(inverse(next_row.bitwiseOR(more))).alias("up"),
                            next_row.bitwiseAND(more).alias("down"), (state["distance"] + cost).alias("distance"))

        # The last row can win back twice the limit at most.
        return F.when(state["distance"] > 3 * limit, state).otherwise(let(let(match(chars, at, char), lambda m: (m.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(m).bitwiseOR(down)
                       .bitwiseAND(bits(full))), move))

    start = F.struct(F.lit(0).alias("at"), bits(full & ~((1 << limit) - 1)).alias("up"), bits(0).alias("down"),
                     F.lit(limit).alias("distance"))
    banded = let(F.split(a, ""), lambda chars: F.aggregate(
        F.split(b, ""), start, lambda state, char: advance(chars, state, char), lambda state: state["distance"]))
    return (F.when(a == b, True).when(F.abs(F.length(a) - F.length(b)) > limit, False)
            .when(F.least(F.length(a), F.length(b)) <= limit, F.levenshtein(a, b) <= limit)  # shorter than the band
            .otherwise(banded <= limit))


def letter_counts(line: Column) -> Column:
    """How often each of ``LETTERS`` occurs, and how many other characters there are."""
    counts = [F.length(line) - F.length(F.replace(line, F.lit(c), F.lit(""))) for c in LETTERS]
    return F.struct(*[n.alias(f"n{i}") for i, n in enumerate(counts)], (F.length(line) - sum(counts, F.lit(0))).alias(f"n{len(LETTERS)}"))


def alike(a: Column, b: Column, limit: int) -> Column:
    """Each edit changes letter counts by two at most, so lines that differ by more can't be within ``limit`` edits."""
    return sum((F.abs(a[f"n{i}"] - b[f"n{i}"]) for i in range(len(LETTERS) + 1)), F.lit(0)) <= 2 * limit


def segment_keys(line: Column, limit: int = MAX_EDITS) -> list[Column]:
    """Hashes under which a line meets every line within ``limit`` edits.

    A line of length n is cut into ``limit`` + 1 segments.  It is found under
    each of its own, and under its substrings that can equal a segment of a
    line that is up to ``limit`` shorter.  A segment can only have moved as far
    as the edits on either side of it allow.
    """
    length, keys = F.length(line), []
    for shorter in range(limit + 1):
        n = length - shorter
        size = F.floor(n / (limit + 1)).cast("int")
        for i in range(limit + 1):
            begin = size * i + 1
            count = size if i < limit else n - size * limit
            left, right = i, limit - i
            for move in range(max(-left, shorter - right), min(left, shorter + right) + 1):
                keys.append(F.xxhash64(n, F.lit(i), F.substr(line, begin + move, count)))
    return keys


def all_keys(line: Column, limit: int, edit_chars: int) -> Column:
    """``segment_keys`` for each number of edits by which this line may differ from another."""
    none = F.array().cast("array<bigint>")
    keys = []
    for edits in range(1, limit + 1):
        fits = F.length(line) >= edits * edit_chars
        if edits < limit:  # the longer line of a pair may have that many characters more
            fits = fits & (F.length(line) < (edits + 1) * edit_chars + edits)
        keys.append(F.when(fits, F.array(*segment_keys(line, edits))).otherwise(none))
    return F.concat(none, *keys)


def lines_match(a: Column, b: Column, limit: int, edit_chars: int) -> Column:
    """Whether two lines differ by no more edits than the shorter one's length allows."""
    shorter, match = F.least(F.length(a), F.length(b)), a == b
    for edits in range(1, limit + 1):
        match = F.when(shorter >= edits * edit_chars, edits_within(a, b, edits)).otherwise(match)
    return match


def find_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", limit: int = MAX_EDITS,
                        edit_chars: int = EDIT_CHARS) -> DataFrame:
    """``(doc, places)``: the lines to remove, counted from 0, of each document that has any.

    ``doc`` is a hash of a document's id and text; see ``remove_repeated_lines``.
    """
    checkpoint_root(docs.sparkSession)
    lines = docs.select(F.col(doc_id).alias("id"), F.xxhash64(doc_id, text).alias("doc"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
    lines = lines.where(F.col("line").rlike(WORDED)).withColumn("hash", F.xxhash64("line"))
    where = lines.select("hash", F.struct("id", "doc", "place").alias("at")).checkpoint()
    firsts = where.groupBy("hash").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).checkpoint()

    # Lines met in the index: frequent ones enter it once only.
    frequent = firsts.where(F.col("n") > FREQUENT_SHARE * where.count()).where("n > 1").select(F.col("hash").alias("_hash"), "first")
    once = (lines.where(F.length("line") >= edit_chars).join(F.broadcast(frequent), F.col("hash") == F.col("_hash"), "left")
            .where(F.col("_hash").isNull() | (F.struct("id", "doc", "place") == F.col("first"))))
    index = once.select("hash", F.explode(all_keys(F.col("line"), limit, edit_chars)).alias("key")).repartition("key")
    met = (index.select("key", "hash", F.expr("min(hash) over (partition by key)").alias("_low"), F.expr("max(hash) over (partition by key)").alias("_high"))
           .where("_low < _high").select("key", "hash").distinct().checkpoint())
    wanted = broadcast_if_small(met.select("hash").distinct())
    texts = lines.join(wanted, "hash", "left_semi").groupBy("hash").agg(F.first("line").alias("line"))
    texts = texts.join(firsts, "hash").select("hash", "line", "first", letter_counts(F.col("line")).alias("letters")).checkpoint()

    # Lines can share a segment and little else; only pairs with like letters leave the join.
    left = met.join(texts.select("hash", "letters"), "hash")
    right = left.select("key", F.col("hash").alias("other"), F.col("letters").alias("_letters"))
    pairs = (left.join(right, "key").where((F.col("hash") < F.col("other")) & alike(F.col("letters"), F.col("_letters"), limit))
             .select("hash", "other").distinct())
    close = (pairs.join(texts, "hash").join(texts.select(F.col("hash").alias("other"), F.col("line").alias("_line"), F.col("first").alias("_first")), "other")
             .where(lines_match(F.col("line"), F.col("_line"), limit, edit_chars)))
    later = close.select(F.when(F.col("first") > F.col("_first"), F.col("hash")).otherwise(F.col("other")).alias("hash")).distinct()

    repeated = (firsts.where("n > 1").select("hash", "first").join(later.withColumn("near", F.lit(True)), "hash", "full")
                .select("hash", "first", F.coalesce("near", F.lit(False)).alias("near")).checkpoint())
    return (where.join(broadcast_if_small(repeated), "hash").where(F.col("near") | (F.col("at") != F.col("first")))
            .groupBy(F.col("at")["doc"].alias("doc")).agg(F.collect_set(F.col("at")["place"]).alias("places")).checkpoint())


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", removed: str | None = None,
                          limit: int = MAX_EDITS, edit_chars: int = EDIT_CHARS) -> DataFrame:
    """``docs`` without lines that come earlier in the table, up to one edit for each ``edit_chars`` and ``limit`` at most.

    Lines without a letter or digit stay.
    Documents are in order of their ids (null first).  Repeated lines within a
    document count too.  Exact copies of a row, with the same id and text, are
    one document here and keep the same lines.  A null text stays null, and a
    text that loses all its lines becomes empty.  ``removed`` names a column
    for the number of lines taken out; other columns pass through unchanged.
    """
    places = find_repeated_lines(docs, doc_id, text, limit, edit_chars).select(F.col("doc").alias("_doc"), F.col("places").alias("_places"))
    joined = docs.join(broadcast_if_small(places), F.xxhash64(doc_id, text) == F.col("_doc"), "left")
    kept = let(F.split(text, "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_places")), lambda i: F.get(lines, i)), "\n"))
    columns = [F.when(F.col("_places").isNull(), F.col(text)).otherwise(kept).alias(text) if c == text else F.col(f"`{c}`")
               for c in docs.columns if c != removed]
    extra = [F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias(removed)] if removed else []
    return joined.select(*columns, *extra)


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without its repeated lines, and how many it lost."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs, removed="n_removed")
