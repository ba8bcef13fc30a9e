"""Rules that tell readable prose from junk, applied cheapest rejection first.

Every rule is a condition on measures of the text.  Their cost and how often
they reject are measured on a few documents, and the cascade evaluates them by
rejections per unit of cost, stopping at the first that fails.  The order
changes the time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root

#: White space that separates words.
SPACES = " \t\n\x0b\f\r"
#: Characters typical of markup, code and tables.
SYMBOLS = "#*$%&|<>"
#: Consecutive words whose repetition counts.
REPEAT_WINDOW = 5
#: Documents on which the rules' costs are measured.
SAMPLE_DOCS = 1000

Measure = Callable[[str], Column]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.filter(F.split(text, "[ \t-\r]+"), lambda w: w != "")


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")


def _repeated_words(found: Column) -> Column:
    """Words inside windows of five that occur twice or more."""
    def covered(places: Column) -> Column:
        # Each window adds the words up to the next one's start.
        steps = F.transform(places, lambda p, i: F.least(F.lit(REPEAT_WINDOW), F.get(places, i + 1) - p))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(windows: Column) -> Column:
        def places(ordered: Column) -> Column:
            same = lambda at, x: F.coalesce(F.get(ordered, at)["hash"] == x["hash"], F.lit(False))
            again = F.filter(ordered, lambda x, i: same(i + 1, x) | F.when(i > 0, same(i - 1, x)).otherwise(False))
            return let(F.sort_array(F.transform(again, lambda x: x["at"])), covered)
        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(let(ordered, places))

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.size(hashes) - REPEAT_WINDOW + 1)
        return F.transform(starts, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, REPEAT_WINDOW))))

    return F.when(F.size(found) > REPEAT_WINDOW, let(
        F.transform(found, lambda w: F.xxhash64(w)), lambda hashes: let(windows(hashes), repeats))).otherwise(0)


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


#: What the rules look at, each from the text alone.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.size(words(text)),
    "word_chars": lambda text: F.length(F.translate(text, SPACES, "")),
    "n_symbols": lambda text: _count(text, SYMBOLS),
    "n_dup_lines": lambda text: let(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))),
    "n_repeat_words": lambda text: let(words(text), _repeated_words),
    "n_lines": lambda text: F.size(_lines(text)),
    "n_exclamations": lambda text: _count(text, "!"),
    "n_capitals": lambda text: F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", "")),
}

#: A document that meets one of these conditions is rejected.
RULES: dict[str, Callable[[Measure], Column]] = {
    "few_words": lambda m: m("n_words") < 10,
    "repeated_words": lambda m: m("n_repeat_words") * 100 > m("n_words") * 20,
    "symbols": lambda m: m("n_symbols") * 10 > m("n_words"),
    "word_length": lambda m: (m("word_chars") < m("n_words") * 2) | (m("word_chars") > m("n_words") * 20),
    "repeated_lines": lambda m: m("n_dup_lines") * 10 > m("n_lines") * 4,
    "exclamations": lambda m: m("n_exclamations") * 2 > m("n_words"),
    "capitals": lambda m: m("n_capitals") * 10 > m("word_chars") * 4,
}


def measures_of(text: str, known: tuple[str, ...] = ()) -> Measure:
    """Looks measures up among the ``known`` columns, or computes them from the column ``text`` where they are used."""
    clean = F.coalesce(F.col(text), F.lit(""))
    return lambda name: F.col(name) if name in known else MEASURES[name](clean)


def rank_rules(docs: DataFrame, measure: Measure, rules: dict = RULES, sample_docs: int = SAMPLE_DOCS) -> list[str]:
    """Rule names by share of documents rejected per second of work, highest first.

    Both are measured on the first ``sample_docs`` documents read, which costs
    no pass over the table.  An empty table keeps the order given.
    """
    checkpoint_root(docs.sparkSession)
    sample = docs.limit(sample_docs).checkpoint()

    def run(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    run(F.lit(False))
    idle = min(run(F.lit(False))[0] for _ in range(2))
    scores = {}
    for name, rule in rules.items():
        condition = rule(measure)
        run(condition)
        seconds, rejected = run(condition)
        scores[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -scores[name])


def passes(measure: Measure, order: list[str], rules: dict = RULES) -> Column:
    """True if no rule rejects the document; later rules aren't evaluated after a rejection."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(rules[name](measure), F.lit(False)).otherwise(verdict)
    return verdict


def keep_good_documents(docs: DataFrame, text: str = "text", rules: dict = RULES) -> DataFrame:
    """The rows of ``docs`` whose text no rule rejects, with their columns unchanged.

    A null text counts as empty and is rejected for having no words.
    """
    measure = measures_of(text)
    return docs.where(passes(measure, rank_rules(docs, measure, rules), rules))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures of every document, whether it breaks a base rule, and whether it is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    named = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    clean = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", clean.alias("text"), words(clean).alias("_words"))
    own = {"n_words": F.size("_words"), "n_repeat_words": _repeated_words(F.col("_words"))}
    measured = split.select("doc_id", "text", *[(own.get(n) if n in own else MEASURES[n](F.col("text"))).cast("long").alias(n) for n in named])
    measure = measures_of("text", named)
    order = rank_rules(docs, measures_of("text"))
    return measured.select("doc_id", *named,
                           (RULES["few_words"](measure) | RULES["repeated_words"](measure)).alias("base_failed"),
                           passes(measure, order).alias("kept"))
