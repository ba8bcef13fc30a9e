"""Job-posting jobs: cleaning, rankings, keyword extraction, the content-based
title recommender and the inputs of the title classifier.

Postings arrive as text: every field but ``job_id`` is a string.  A job may be
posted twice (internal and external); rows equal in (job_id, posting_type)
are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import (ENGLISH_STOP_WORDS, capitalize_words, hash_fraction,
                                       split_tokens, strip_digits, strip_punctuation, text_to_int, title_case,
                                       token_count, word_tokens)
from kestrel.operators.ordering import ordered_index
from kestrel.operators.stats import pair_correlations
from kestrel.operators.text import (cosine_pairs, overlap_ratio, rake_keywords, ranked_vocabulary,
                                    smoothed_tfidf, term_frequencies, top_matches, unit_tfidf)
from kestrel.session import work_dir
from kestrel.sources.merged import MergedTable
from kestrel.sources.tables import SCHEMAS, read_table

DOC_KEY = ["job_id", "posting_type"]


def postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_postings")


def distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (job_id, posting_type); repeated rows are copies."""
    return postings(spark, data_dir).dropDuplicates(DOC_KEY)


def full_time_flag(salary: Column, flag: str = "full_time_part_time", only_missing: bool = False) -> Column:
    """``F`` above a lower salary of 2000 and ``P`` below it; at exactly 2000 or without a salary, the stored flag.

    With ``only_missing`` a stored flag is never changed.
    """
    known = F.col(flag) if only_missing else F.lit(None)
    return F.coalesce(known, F.when(salary > 2000, F.lit("F")).when(salary < 2000, F.lit("P")), F.col(flag))


def clean_postings(df: DataFrame) -> DataFrame:
    """Keep the needed columns, cast counts and salaries, impute the full-time flag, split texts."""
    sal_from = text_to_int("salary_range_from")
    flag = full_time_flag(sal_from)
    return df.select(
        "job_id", "posting_type", "agency",
        text_to_int("num_positions").alias("num_positions"),
        "business_title", "job_category", flag.alias("full_time_part_time"),
        sal_from.alias("salary_range_from"),
        text_to_int("salary_range_to").alias("salary_range_to"),
        "job_description",
        split_tokens("minimum_qual_requirements").alias("minimum_qual_requirements"),
        split_tokens("preferred_skills").alias("preferred_skills"),
        "additional_information")


def postings_clean(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clean every posting row and write the cleaned table; returns it as read back."""
    target = target or work_dir(spark, "postings_clean")
    clean_postings(postings(spark, data_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def title_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct titles as stored, and distinct titles trimmed and lower-cased."""
    df = postings(spark, data_dir)
    norm = F.lower(F.regexp_replace("business_title", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    counts = df.groupBy("business_title").agg(F.count(F.lit(1)).alias("_n"), F.first(norm).alias("_norm"))
    return counts.agg(F.sum("_n").cast("long").alias("n_rows"),
                      F.count(F.lit(1)).cast("long").alias("n_raw"),
                      F.count_distinct(F.coalesce(F.col("_norm"), F.lit("\u0000null"))).cast("long")
                      .alias("n_normalised"))


def _top_titles(df: DataFrame, value, name: str, k: int, nulls_last: bool) -> DataFrame:
    grouped = df.where(F.col("business_title").isNotNull()).groupBy("business_title").agg(value.alias(name))
    order = [F.col(name).desc_nulls_last() if nulls_last else F.col(name).desc(), F.col("business_title").asc()]
    top = grouped.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "business_title", name)


def title_vacancies_top15(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Titles with the most open positions (all rows count, titles as stored)."""
    total = F.coalesce(F.sum(text_to_int("num_positions")), F.lit(0)).cast("long")
    return _top_titles(postings(spark, data_dir), total, "positions", k, nulls_last=False)


def title_salary_top15(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Titles with the highest mean upper salary (all rows count, titles as stored)."""
    mean = F.avg(text_to_int("salary_range_to").cast("double"))
    return _top_titles(postings(spark, data_dir), mean, "mean_salary_to", k, nulls_last=True)


def text_length_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations among the lower salary and the word counts of requirements and skills."""
    df = postings(spark, data_dir).select(
        text_to_int("salary_range_from").cast("double").alias("salary"),
        token_count("minimum_qual_requirements").cast("double").alias("qual_words"),
        token_count("preferred_skills").cast("double").alias("skill_words"))
    df = df.where(F.col("salary").isNotNull())
    return pair_correlations(df, ["salary", "qual_words", "skill_words"]).select("col_a", "col_b", "correlation")


def description_word_frequencies(spark: SparkSession, data_dir: str, k: int = 150,
                                 stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """The ``k`` most frequent description words, stop words removed: word-cloud counts."""
    words = postings(spark, data_dir).select(F.explode(word_tokens("job_description", min_len=2)).alias("word"))
    words = words.where(~F.col("word").isin(list(stop_words)))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count")


def _combined_text(df: DataFrame) -> DataFrame:
    return df.withColumn("_text", F.concat_ws(" ", "business_title", "job_description",
                                              "minimum_qual_requirements", "preferred_skills"))


#: Postings whose texts one task takes apart.
KEYWORD_TASK_ROWS = 4_000


def spread_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct postings, for work on their texts.

    A posting has far more words than its size in a shuffle suggests, so the
    number of tasks follows the number of postings.
    """
    rows = postings(spark, data_dir)
    return rows.repartition(max(2, rows.count() // KEYWORD_TASK_ROWS + 1), *DOC_KEY).dropDuplicates(DOC_KEY)


def posting_rake_keywords(spark: SparkSession, data_dir: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Keywords and degrees of each distinct posting's combined text."""
    docs = _combined_text(spread_postings(spark, data_dir))
    return rake_keywords(docs, DOC_KEY, "_text", stop_words)


def title_keyword_documents(spark: SparkSession, data_dir: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """One keyword document per title-cased title, from its first posting.

    Postings are reduced to the first one per title before keywords are
    extracted, so no work is spent on postings that are then dropped.
    """
    df = postings(spark, data_dir).withColumn("title", title_case(F.trim("business_title")))
    df = df.where(F.col("title").isNotNull())
    first = (df.groupBy("title").agg(F.min(F.struct("job_id", "posting_type")).alias("_k"))
             .select("title", "_k.job_id", "_k.posting_type"))
    kept = _combined_text(distinct_postings(spark, data_dir).join(first, DOC_KEY, "left_semi"))
    kw = rake_keywords(kept, DOC_KEY, "_text", stop_words)
    lists = (kw.groupBy(*DOC_KEY)
             .agg(F.array_sort(F.collect_list(F.struct("first_pos", "word"))).alias("_kw"))
             .select(*DOC_KEY, F.array_join(F.transform("_kw", lambda s: s["word"]), ", ").alias("keywords")))
    return (first.join(lists, DOC_KEY, "left")
            .select("title", "job_id", "posting_type", F.coalesce("keywords", F.lit("")).alias("keywords")))


def title_ngram_tfidf(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Unit-length smoothed TF-IDF of 1- to 3-grams of each title's keyword document.

    The keyword documents are checkpointed first: they are read twice (for
    the document count and for the terms) and extracting them is the
    expensive step.
    """
    docs = docs if docs is not None else title_keyword_documents(spark, data_dir).checkpoint(eager=True)
    return smoothed_tfidf(docs, "title", "keywords", n_max=3)


def _title_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_ngram_tfidf(spark, data_dir).checkpoint(eager=True)


def title_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of every pair of different titles that share a term."""
    return cosine_pairs(_title_weights(spark, data_dir), "title")


def _recommended(weights: DataFrame, k: int = 10, titles: list[str] | None = None) -> DataFrame:
    queries = weights if titles is None else weights.where(F.col("title").isin(titles))
    return top_matches(queries.withColumnRenamed("title", "query_title"), weights, k, "query_title", "title")


def title_recommendations(spark: SparkSession, data_dir: str, k: int = 10, titles: list[str] | None = None) -> DataFrame:
    """The ``k`` titles most similar to each title, itself included; with ``titles`` only for those."""
    return _recommended(_title_weights(spark, data_dir), k, titles)


def default_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What people look for in other words: civil-service titles, job categories and a free text."""
    df = postings(spark, data_dir)
    stored = df.select(F.explode(F.array("civil_service_title", "job_category")).alias("request"))
    return stored.distinct().unionByName(spark.createDataFrame([("data & records clerk",)], "request string"))


def title_search(spark: SparkSession, data_dir: str, requests: list[str] | None = None, k: int = 10) -> DataFrame:
    """The ``k`` titles whose keywords fit each requested title or text best.

    A request is trimmed and title-cased like the titles.  A known title is
    compared by its own keyword document and any other request by its own
    words, weighted by how many titles hold them; words that no title holds are
    ignored.  Null requests and those without known words have no rows.
    """
    docs = title_keyword_documents(spark, data_dir).checkpoint()
    weights = title_ngram_tfidf(spark, data_dir, docs).checkpoint()
    asked = default_requests(spark, data_dir) if requests is None else \
        spark.createDataFrame([(r,) for r in requests], "request string")
    asked = asked.select(title_case(F.trim("request")).alias("request")).where("request is not null").distinct().checkpoint()
    known = asked.join(weights, F.col("request") == F.col("title")).select("request", "term", "weight")
    new = asked.join(docs, F.col("request") == F.col("title"), "left_anti").withColumn("text", F.col("request"))
    holders = weights.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weighed = unit_tfidf(term_frequencies(new, "request", "text"), holders, docs.count(), "request")
    return top_matches(known.unionByName(weighed), weights, k, "request", "title")


def _overlap(spark: SparkSession, data_dir: str, unit: str) -> DataFrame:
    docs = title_keyword_documents(spark, data_dir).checkpoint(eager=True)
    weights = title_ngram_tfidf(spark, data_dir, docs).checkpoint(eager=True)
    recs = _recommended(weights)
    if unit == "word":
        members = F.array_distinct(F.filter(F.split("keywords", ", "), lambda w: w != ""))
    else:
        members = F.array_distinct(F.filter(F.split("keywords", ""), lambda c: c != ""))
    sets = docs.select("title", members.alias("_set"))
    out = overlap_ratio(recs.select("query_title", "title"), sets, "query_title", "title", "title", "_set")
    return out.select(F.col("query_title").alias("title"), "n_recs", "overlap")


def recommendation_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean keyword overlap of each title's recommendations over the largest, counted in words."""
    return _overlap(spark, data_dir, "word")


def recommendation_overlap_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same ratio counted on distinct characters of the keyword strings."""
    return _overlap(spark, data_dir, "char")


def posting_text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and comma-separated token text of every distinct posting for the title classifier."""
    df = spread_postings(spark, data_dir)
    joint = F.concat_ws(" ", capitalize_words("business_title"), capitalize_words("job_description"),
                        capitalize_words("minimum_qual_requirements"))
    joint = F.replace(strip_digits(strip_punctuation(joint)), F.lit(" "), F.lit(","))
    return df.select(*DOC_KEY, capitalize_words(F.trim("business_title")).alias("label"), joint.alias("joint"))


def postings_split(spark: SparkSession, data_dir: str, test: float = 0.2, valid: float = 0.1,
                   seed: int = 42) -> DataFrame:
    """Train, validation and test assignment per job, reproducible from a seeded hash.

    A job goes to test when the hash of its id is below ``test``, so both of
    its postings fall together.  The validation set is the last ``valid``
    share of the remaining postings in (job_id, posting_type) order.
    """
    docs = distinct_postings(spark, data_dir).select(*DOC_KEY).withColumn("h", hash_fraction("job_id", seed))
    rest = docs.where(F.col("h") >= test)
    t = rest.count()
    cut = int(t * (1.0 - valid)) if t else 0
    idx = ordered_index(rest, DOC_KEY, index_col="_i")
    tagged = idx.select(*DOC_KEY, "h", F.when(F.col("_i") >= cut, F.lit("valid")).otherwise(F.lit("train"))
                        .alias("split"))
    tests = docs.where(F.col("h") < test).withColumn("split", F.lit("test"))
    return tagged.unionByName(tests)


def posting_tokens(docs: DataFrame, *keep: str) -> DataFrame:
    """Lower-cased words of each posting's joint text, one row each."""
    toks = F.filter(F.split(F.lower("joint"), r"[,\s\p{Z}]+"), lambda t: t != "")
    return docs.select(*DOC_KEY, *keep, F.explode(toks).alias("token"))


def training_tokens(spark: SparkSession, data_dir: str):
    """Distinct postings with label, joint text and split, and their lower-cased tokens."""
    norm = posting_text_normalize(spark, data_dir)
    split = postings_split(spark, data_dir).select(*DOC_KEY, "split")
    docs = norm.join(split, DOC_KEY).checkpoint(eager=True)
    return docs, posting_tokens(docs, "split")


def is_training(col="split"):
    """Training documents are the 'train' and 'valid' splits."""
    return F.col(col).isin("train", "valid")


def title_vocabulary(spark: SparkSession, data_dir: str, size: int = 999) -> DataFrame:
    """The ``size`` most frequent training words, indexed from 1 (0 is reserved)."""
    _, tokens = training_tokens(spark, data_dir)
    return ranked_vocabulary(tokens.where(is_training()), DOC_KEY, "token", size)


def log_tfidf_features(docs: DataFrame, tokens: DataFrame, vocab: DataFrame, n_train: int) -> DataFrame:
    """``(1 + ln tf) * ln(1 + N / (1 + df))`` for every document and vocabulary word it holds.

    The vocabulary is capped (hundreds of rows), so it is broadcast.
    """
    v = F.broadcast(vocab.select(F.col("word").alias("token"), "index", "doc_count"))
    tf = tokens.join(v, "token").groupBy(*DOC_KEY, "index", "doc_count").agg(F.count(F.lit(1)).alias("tf"))
    weight = (1 + F.log(F.col("tf").cast("double"))) * F.log(1 + F.lit(float(n_train)) / (1 + F.col("doc_count")))
    return tf.select(*DOC_KEY, F.col("index").cast("int"), weight.alias("weight"))


def title_log_tfidf(spark: SparkSession, data_dir: str, size: int = 999) -> DataFrame:
    """Log TF-IDF weights of every posting over the training vocabulary."""
    docs, tokens = training_tokens(spark, data_dir)
    vocab = ranked_vocabulary(tokens.where(is_training()), DOC_KEY, "token", size)
    n_train = docs.where(is_training()).count()
    return log_tfidf_features(docs, tokens, vocab, n_train)


def label_classes(docs: DataFrame) -> DataFrame:
    """Distinct training labels in code-point order, numbered from 0."""
    labels = docs.where(is_training() & F.col("label").isNotNull()).select("label").distinct()
    return ordered_index(labels, ["label"], index_col="_i").select(
        "label", F.col("_i").cast("int").alias("label_index"))


def title_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class index of each posting's label, fixed by the sorted training labels."""
    docs, _ = training_tokens(spark, data_dir)
    classes = label_classes(docs).checkpoint(eager=True)
    n_classes = classes.count()
    return (docs.join(classes, "label", "left")
            .select(*DOC_KEY, "label", "label_index", F.lit(n_classes).cast("int").alias("n_classes")))


def title_salary_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lower and upper salary per title (as stored) and salary frequency.

    Annual, hourly and daily amounts are not comparable, so each frequency
    gets its own row.  Distinct postings count once; salaries are cast by
    the integer rule of ``text_to_int`` and unparseable ones are skipped.
    """
    df = distinct_postings(spark, data_dir).where(F.col("business_title").isNotNull())
    return df.groupBy("business_title", "salary_frequency").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.avg(text_to_int("salary_range_from").cast("double")).alias("mean_salary_from"),
        F.avg(text_to_int("salary_range_to").cast("double")).alias("mean_salary_to"))


def agency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency: distinct postings, open positions and mean upper salary of annual postings.

    Positions and salaries are cast by the integer rule of ``text_to_int``;
    only postings paid annually enter the salary mean, so amounts compare.
    """
    df = distinct_postings(spark, data_dir)
    annual_to = F.when(F.col("salary_frequency") == "Annual", text_to_int("salary_range_to").cast("double"))
    return df.groupBy("agency").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.coalesce(F.sum(text_to_int("num_positions")), F.lit(0)).cast("long").alias("positions"),
        F.avg(annual_to).alias("mean_annual_salary_to"))


def title_similarity_groups(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Groups of titles linked by TF-IDF cosine of at least ``threshold``, to merge near-duplicate titles.

    Every title with terms belongs to one group; ``group_title`` is the
    group's smallest title and ``group_size`` its number of titles.
    """
    from kestrel.operators.relational import connected_components
    weights = _title_weights(spark, data_dir)
    links = cosine_pairs(weights, "title").where(F.col("score") >= threshold)
    titles = weights.select("title").distinct()
    groups = connected_components(titles, links, "title", "title_a", "title_b")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select("title", F.col("component").alias("group_title"), "group_size")


def _newest_postings(rows: DataFrame) -> DataFrame:
    """The last updated row of each posting; of several, always the same one."""
    others = [c for c in SCHEMAS["job_postings"].names if c not in (*DOC_KEY, "posting_updated")]
    newest = F.max(F.struct("posting_updated", *others, "version")).alias("_row")
    return rows.groupBy(*DOC_KEY).agg(newest).select(*DOC_KEY, "_row.*")


def postings_table(spark: SparkSession, path: str) -> MergedTable:
    """Postings as last updated, one row for each job and posting type, merged from batches in any order."""
    return MergedTable(spark, path, SCHEMAS["job_postings"], _newest_postings)


def current_jobs(df: DataFrame) -> DataFrame:
    """One row per job: its last updated posting, ties going to the smaller posting type, and all its posting types.

    Only a missing full-time flag is filled in from the salary.  ``df`` holds one
    row for each job and posting type.
    """
    salary = text_to_int("salary_range_from")
    row = F.struct("posting_updated", "posting_type", "agency", "business_title",
                   text_to_int("num_positions").alias("num_positions"),
                   full_time_flag(salary, only_missing=True).alias("full_time_part_time"),
                   salary.alias("salary_range_from"), text_to_int("salary_range_to").alias("salary_range_to"), "salary_frequency")
    latest = F.max("posting_updated").over(Window.partitionBy("job_id"))
    ranked = df.select("job_id", row.alias("_row"), F.col("posting_updated").eqNullSafe(latest).alias("_latest"))
    jobs = ranked.groupBy("job_id").agg(
        F.array_sort(F.collect_set("_row.posting_type")).alias("posting_types"),
        F.min_by("_row", F.when(F.col("_latest"), F.col("_row.posting_type"))).alias("_row"))
    return jobs.select("job_id", "posting_types", *[F.col("_row")[c].alias(c) for c in (
        "posting_updated", "agency", "business_title", "num_positions", "full_time_part_time", "salary_range_from",
        "salary_range_to", "salary_frequency")])


def job_register(spark: SparkSession, data_dir: str, target: str | None = None,
                 batches: list[DataFrame] | None = None) -> DataFrame:
    """One current record per job, merged from its internal and external postings.

    The postings of ``data_dir``, or the given ``batches``, are merged into the
    table at ``target``.  Later batches may come in any order, and merging one
    again changes nothing.
    """
    table = postings_table(spark, target or work_dir(spark, "job_register"))
    for batch in batches if batches is not None else [postings(spark, data_dir)]:
        table.add(batch)
    return current_jobs(table.write_whole())
