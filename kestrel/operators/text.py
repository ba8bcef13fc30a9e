"""Text operators: keyword extraction, term weighting, similarity and recommendation.

All of them work on long tables (one row per document and term) built with
``explode``, so the work of one document stays in one row or one group and
the corpus is spread over the cluster by term or by document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import ENGLISH_STOP_WORDS, WORD_CLASS, drop_stop_words
from kestrel.session import checkpoint_root


def rake_keywords(docs: DataFrame, keys: list[str], text: str,
                  stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Rapid automatic keyword extraction (Rose et al., 2010), words only.

    ``text`` is lower-cased and cut into tokens (maximal runs of letters,
    digits and underscores).  A phrase is a run of non-stop tokens separated
    only by white space; stop words and any other character end it.  A
    word's degree is the summed length (in tokens) of every phrase occurrence
    that contains it, each occurrence counted once.  Returns ``(keys..., word, degree, first_pos)`` where
    ``first_pos`` is the 0-based position of the word's first token.

    Phrases are found inside each row with array functions; the only shuffle
    is the final grouping by document and word.
    """
    lowered = F.lower(F.col(text))
    pattern = f"({WORD_CLASS}+)([^\\p{{L}}\\p{{N}}_]*)"
    toks = F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(pattern), 1)
    gaps = F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(pattern), 2)
    pairs = F.arrays_zip(toks.alias("t"), gaps.alias("g"))

    def piece(z: Column, i: Column) -> Column:
        t = z["t"]
        word = F.when(t.isin(*stop_words), F.lit("|")).otherwise(F.concat(t, F.lit("#"), i.cast("string")))
        cut = F.when(z["g"].rlike(r"[^\s\p{Z}]"), F.lit("|")).otherwise(F.lit(" "))
        return F.concat(word, cut)

    joined = F.array_join(F.transform(pairs, piece), "")
    base = docs.select(*keys, joined.alias("_joined"))
    phrases = base.select(*keys, F.explode(F.split("_joined", r"\|")).alias("_p"))
    words = phrases.select(*keys, F.filter(F.split(F.trim(F.col("_p")), " "), lambda w: w != "").alias("_w"))
    names = F.transform("_w", lambda w: F.split(w, "#")[0])
    items = F.transform("_w", lambda w, i: F.struct(
        F.split(w, "#")[0].alias("word"),
        F.split(w, "#")[1].cast("int").alias("pos"),
        (F.array_position(names, F.split(w, "#")[0]) == i + 1).alias("first")))
    flat = (words.where(F.size("_w") > 0)
            .select(*keys, F.size("_w").alias("_len"), F.explode(items).alias("_it"))
            .select(*keys, "_len", "_it.word", "_it.pos", "_it.first"))
    # A phrase adds its length once to each distinct word in it, however often the word repeats there.
    return flat.groupBy(*keys, "word").agg(
        F.sum(F.when(F.col("first"), F.col("_len")).otherwise(0)).cast("long").alias("degree"),
        F.min("pos").alias("first_pos"))


def ngram_terms(tokens: Column, n_max: int = 3) -> Column:
    """Every run of 1..``n_max`` consecutive tokens, joined by single spaces.

    Shifted copies of the token array are zipped, so the work is linear in
    the number of tokens.
    """
    grams = [tokens]
    for n in range(2, n_max + 1):
        shifted = [F.slice(tokens, k + 1, 1 << 30).alias(f"s{k}") for k in range(n)]
        zipped = F.filter(F.arrays_zip(*shifted), lambda z: z[f"s{n - 1}"].isNotNull())
        grams.append(F.transform(zipped, lambda z: F.concat_ws(" ", *[z[f"s{k}"] for k in range(n)])))
    return F.flatten(F.array(*grams))


def term_frequencies(docs: DataFrame, key: str, text: str, n_max: int = 3, min_len: int = 2,
                     stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """``(key, term, tf)``: how often each document holds each n-gram of its words.

    Words are lower-cased runs of at least ``min_len`` word characters, stop
    words removed before n-grams are formed.
    """
    toks = drop_stop_words(
        F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))),
                             F.lit(f"({WORD_CLASS}{{{min_len},}})"), 1), stop_words)
    terms = docs.select(key, F.explode(ngram_terms(toks, n_max)).alias("term"))
    return terms.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def unit_tfidf(tf: DataFrame, df: DataFrame, n_docs: int, key: str) -> DataFrame:
    """``(key, term, weight)``: unit-length ``tf * (ln((1+N)/(1+df)) + 1)``; terms missing in ``df`` are left out."""
    raw = tf.join(df, "term").withColumn(
        "raw", F.col("tf") * (F.log((F.lit(1.0 + n_docs)) / (F.col("df") + 1)) + 1))
    norm = Window.partitionBy(key)
    return raw.select(key, "term", (F.col("raw") / F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(norm))).alias("weight"))


def smoothed_tfidf(docs: DataFrame, key: str, text: str, n_max: int = 3, min_len: int = 2,
                   stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Unit-length smoothed TF-IDF of word n-grams.

    ``N`` counts every document, including those without terms.  Returns
    ``(key, term, weight)``.
    """
    n_docs = docs.select(key).distinct().count()
    tf = term_frequencies(docs, key, text, n_max, min_len, stop_words)
    return unit_tfidf(tf, tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")), n_docs, key)


def cosine_pairs(weights: DataFrame, key: str, term: str = "term", weight: str = "weight",
                 hot_term_rows: int = 50_000, queries: DataFrame | None = None) -> DataFrame:
    """Dot products of unit vectors for every pair of different keys sharing a term.

    The join on term emits, per term, one row per pair of documents holding
    it.  A term held by more than ``hot_term_rows`` documents is split: its
    left side is spread over ``ceil(df / hot_term_rows)`` salts and its right
    side copied once per salt, so no single task receives all of a hot
    term's pairs.  Partial sums are combined per pair.  With ``queries`` (a
    table holding ``key``) only those keys are compared with the others,
    which is exact for them and bounds the join by their terms.  Returns
    ``(<key>_a, <key>_b, score)``.
    """
    df = weights.groupBy(term).agg(F.count(F.lit(1)).alias("_df"))
    salted = weights.join(df, term).withColumn(
        "_salts", F.greatest(F.lit(1), F.ceil(F.col("_df") / F.lit(hot_term_rows))).cast("int"))
    query_side = salted if queries is None else salted.join(queries.select(key).distinct(), key, "left_semi")
    left = query_side.select(F.col(key).alias(f"{key}_a"), term, F.col(weight).alias("_wa"),
                         F.pmod(F.xxhash64(F.col(key)), F.col("_salts")).cast("int").alias("_salt"))
    right = salted.select(F.col(key).alias(f"{key}_b"), term, F.col(weight).alias("_wb"),
                          F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt"))
    pairs = (left.join(right, [term, "_salt"])
             .where(F.col(f"{key}_a") != F.col(f"{key}_b"))
             .groupBy(f"{key}_a", f"{key}_b")
             .agg(F.sum(F.col("_wa") * F.col("_wb")).alias("score")))
    return pairs


#: Weights of queries that are sent to every task at once; more queries are compared in blocks.
QUERY_BLOCK_ROWS = 1_000_000


def top_matches(queries: DataFrame, items: DataFrame, k: int = 10, query: str = "query", item: str = "item",
                digits: int = 9) -> DataFrame:
    """For every query, the ``k`` items with the largest positive dot product of term weights.

    ``queries`` and ``items`` hold a key (columns ``query`` and ``item``),
    ``term`` and ``weight``.  Items are laid out by key once, and blocks of queries
    of bounded size are sent to them, so each task has the whole scores of its own items
    and passes on only its best ``k`` for each query: pairs are never shuffled,
    and a term that all items hold makes no task larger than others.  Ranked by
    score rounded to ``digits``, then by key.  Returns ``(query, rank, item, score)``.
    """
    checkpoint_root(queries.sparkSession)
    wanted = queries.select(F.col(query).alias("_query"), "term", F.col("weight").alias("_weight"))
    blocks = wanted.count() // QUERY_BLOCK_ROWS + 1
    # A stated number of partitions keeps the product parallel: it has far more rows than the weights.
    tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    layout = items.select(F.col(item).alias("_item"), "term", "weight").repartition(tasks, "_item")
    if blocks > 1:
        wanted, layout = wanted.checkpoint(), layout.checkpoint()
    order = Window.partitionBy("_query").orderBy(F.round("score", digits).desc(), F.col("_item").asc())
    found = []
    for b in range(blocks):
        block = wanted if blocks == 1 else wanted.where(F.pmod(F.xxhash64("_query"), F.lit(blocks)) == b)
        scores = (layout.join(F.broadcast(block), "term").groupBy("_item", "_query")
                  .agg(F.sum(F.col("weight") * F.col("_weight")).alias("score")).where(F.col("score") > 0))
        found.append(scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    return reduce(DataFrame.unionByName, found).select(
        F.col("_query").alias(query), F.col("rank").cast("int").alias("rank"), F.col("_item").alias(item), "score")


def overlap_ratio(recs: DataFrame, sets: DataFrame, query: str, item: str, key: str, members: str) -> DataFrame:
    """Per query, mean overlap of its recommendations' sets with its own, over the largest overlap."""
    q = sets.select(F.col(key).alias(query), F.col(members).alias("_q"))
    r = sets.select(F.col(key).alias(item), F.col(members).alias("_r"))
    joined = recs.join(q, query).join(r, item).withColumn("_o", F.size(F.array_intersect("_q", "_r")))
    return (joined.groupBy(query)
            .agg(F.count(F.lit(1)).cast("int").alias("n_recs"), F.avg("_o").alias("_mean"), F.max("_o").alias("_max"))
            .select(query, "n_recs", F.when(F.col("_max") > 0, F.col("_mean") / F.col("_max")).alias("overlap")))


def ranked_vocabulary(tokens: DataFrame, doc: list[str], token: str, size: int,
                      first_index: int = 1) -> DataFrame:
    """Words ranked by total count (descending, then word), the first ``size`` indexed.

    Returns ``(word, index, count, doc_count)``; ``doc_count`` is the number of
    documents holding the word.  The ranking is a top-``size`` query, so
    only ``size`` rows per partition move to the final ordering.
    """
    counts = (tokens.groupBy(token, *doc).agg(F.count(F.lit(1)).alias("_c"))
              .groupBy(token).agg(F.sum("_c").alias("count"), F.count(F.lit(1)).alias("doc_count")))
    top = counts.orderBy(F.col("count").desc(), F.col(token).asc()).limit(size)
    w = Window.orderBy(F.col("count").desc(), F.col(token).asc())
    return top.select(F.col(token).alias("word"),
                      (F.row_number().over(w) + (first_index - 1)).cast("int").alias("index"),
                      F.col("count").cast("long"), F.col("doc_count").cast("long"))
