"""Column expressions shared by the jobs.

Everything here is a plain ``Column`` built from Spark's built-in functions,
so it runs inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters for tokenising: Unicode letters, digits and underscore.
# (``\w`` is ASCII-only in Java regular expressions.)
WORD_CLASS = r"[\p{L}\p{N}_]"

# Spark's default English stop-word list (StopWordsRemover, "english"), 181 words.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)


def hash_fraction(key: Column | str, seed: int = 42) -> Column:
    """Portable pseudo-random number in [0, 1) from a key and a seed.

    The first 8 hex digits of ``md5('<seed>:<key>')`` read as an unsigned
    32-bit number, divided by 2^32.  Any engine with MD5 gives the same value,
    and it does not depend on partitioning or row order.
    """
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    digits = F.substring(F.md5(text), 1, 8)
    return F.conv(digits, 16, 10).cast("long") / F.lit(4294967296.0)


def text_to_int(col: Column | str) -> Column:
    """Whole part of a number written as text, truncated toward zero.

    Spaces around the text are ignored; an optional sign, one digit or more and
    an optional fraction are accepted.  Anything else, or a value outside the
    int range, gives null.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(F.trim(col), r"\A([+-]?[0-9]+)(\.[0-9]*)?\z", 1).try_cast("int")


def capitalize_words(col: Column | str) -> Column:
    """First character of each space-separated word upper-cased, the rest lower."""
    col = F.col(col) if isinstance(col, str) else col
    return F.initcap(col)


def title_case(col: Column | str) -> Column:
    """Capitalise every maximal run of letters: ``it's 2nd`` becomes ``It'S 2Nd``."""
    col = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r))
    return F.when(col.isNotNull(), F.array_join(fixed, ""))


def strip_punctuation(col: Column | str) -> Column:
    """Delete every ASCII punctuation character, leaving no space behind."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(col, r"\p{Punct}", "")


def strip_digits(col: Column | str) -> Column:
    """Delete the digits 0-9."""
    col = F.col(col) if isinstance(col, str) else col
    return F.translate(col, "0123456789", "")


def split_tokens(col: Column | str, sep: str = " ") -> Column:
    """Split at every occurrence of ``sep``; empty pieces are kept, null stays null."""
    col = F.col(col) if isinstance(col, str) else col
    return F.split(col, F.lit(sep), -1)


def token_count(col: Column | str, sep: str = " ", null_as: int | None = -1) -> Column:
    """Number of pieces of ``split_tokens``; ``null_as`` for a null text."""
    n = F.size(split_tokens(col, sep))
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col.isNull(), F.lit(null_as)).otherwise(n)


def word_tokens(col: Column | str, min_len: int = 1, lower: bool = True) -> Column:
    """Maximal runs of word characters (at least ``min_len``), optionally lower-cased."""
    col = F.col(col) if isinstance(col, str) else col
    if lower:
        col = F.lower(col)
    pattern = WORD_CLASS + ("+" if min_len <= 1 else "{%d,}" % min_len)
    return F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit(f"({pattern})"), 1)


def drop_stop_words(tokens: Column, words=ENGLISH_STOP_WORDS) -> Column:
    return F.filter(tokens, lambda t: ~t.isin(*words))
