"""The register of jobs and the search for titles."""

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from kestrel.plans import postings, skills
from kestrel.sources.tables import SCHEMAS


def _posting(job_id, posting_type, updated, **fields):
    known = {"job_id": job_id, "posting_type": posting_type, "posting_updated": updated, "business_title": f"{posting_type} {updated}", **fields}
    return tuple(known.get(c) for c in SCHEMAS["job_postings"].names)


def test_current_posting_and_full_time_flag(spark, scratch):
    rows = [_posting(1, "External", "2024-01-02", salary_range_from="900"), _posting(1, "Internal", "2024-01-02", full_time_part_time="P"),
            _posting(2, "External", None, full_time_part_time="P", salary_range_from="9000"), _posting(2, "Internal", "2023-01-01", salary_range_from=" 2000.9"),
            _posting(3, "Internal", None, salary_range_from="2001"), _posting(4, "Internal", "x", full_time_part_time="P", salary_range_from="50000")]
    batch = spark.createDataFrame(rows + rows[:2], SCHEMAS["job_postings"])
    got = {r["job_id"]: r for r in postings.job_register(spark, "", os.path.join(scratch, "jobs-hand"), [batch]).collect()}
    assert {k: (r["business_title"], r["full_time_part_time"]) for k, r in got.items()} == {
        1: ("External 2024-01-02", "P"), 2: ("Internal 2023-01-01", None), 3: ("Internal None", "F"), 4: ("Internal x", "P")}
    assert got[1]["posting_types"] == ["External", "Internal"] and got[3]["posting_types"] == ["Internal"]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[1::2])
def test_register_does_not_depend_on_batches(spark, small_dir, scratch, order):
    """Older and newer states of the same postings, merged in any order and some of them again."""
    df = postings.postings(spark, small_dir)
    older = df.withColumn("posting_updated", F.lit("1999")).withColumn("agency", F.lit("before"))
    batches = [older, df.where("job_id % 2 = 0"), df.where("job_id % 4 != 2")]
    expected = sorted(map(tuple, postings.job_register(spark, small_dir).collect()))
    target = os.path.join(scratch, "jobs-" + "".join(map(str, order)))
    for i in (*order, order[0]):
        register = postings.job_register(spark, "", target, [batches[i]])
    assert sorted(map(tuple, register.collect())) == expected


def test_title_search_laws(spark, small_dir):
    recommended = {}
    for r in postings.title_recommendations(spark, small_dir).collect():
        recommended.setdefault(r["query_title"], []).append((r["rank"], r["title"], round(r["score"], 9)))
    title = max(recommended)
    assert {r["query_title"] for r in postings.title_recommendations(spark, small_dir, titles=[title]).collect()} == {title}
    keywords = postings.title_keyword_documents(spark, small_dir).where(F.length("keywords") > 0).orderBy("title").first()
    words = keywords["keywords"].replace(",", "")
    asked = [f" {title.upper()} ", title.lower(), None, "", "qqqq zzzz", words, f"{words} qqqq"]
    found = {}
    for r in postings.title_search(spark, small_dir, asked).collect():
        found.setdefault(r["request"], []).append((r["rank"], r["title"], round(r["score"], 9)))
    assert sorted(found.pop(title)) == sorted(recommended[title])
    assert len(found) == 2, "requests without known words have no rows"
    plain, with_unknown = (sorted(found[r]) for r in sorted(found, key=len))
    assert plain[0] == (1, keywords["title"], 1.0), "its own keywords find a title exactly"
    assert plain == with_unknown, "unknown words are ignored"


def test_default_requests_cover_stored_names(spark, small_dir):
    got = {r["request"] for r in postings.title_search(spark, small_dir).collect()}
    df = postings.postings(spark, small_dir)
    stored = {r[0] for c in ("civil_service_title", "job_category") for r in df.select(postings.title_case(F.trim(c))).distinct().collect()}
    assert got - {"Data & Records Clerk"} <= stored and got


def test_skill_rules_equal_counts_of_all_word_sets(spark, tmp_path):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["Weld", "weld,", "cut", "the", "drive", "read", "Éclair", "x"], [4, 2, 5, 9, 3, 2, 2, 9], k=rng.randint(1, 9))) for _ in range(120)]
    rows = [_posting(i // 2, ("External", "Internal")[i % 2], None, preferred_skills=t if i % 9 else None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows + rows[:9], SCHEMAS["job_postings"]).write.parquet(f"{tmp_path}/job_postings.parquet")
    jobs = {}
    for i, text in enumerate(texts):
        if i % 9:
            jobs.setdefault(i // 2, set()).update({w.strip(",").lower() for w in text.split()} - {"the", "x"})
    jobs = [s for s in jobs.values() if s]
    having = lambda words: sum(set(words) <= s for s in jobs)
    expected = {}
    for size in range(1, 5):
        for words in itertools.combinations(sorted(set().union(*jobs)), size):
            for implied in set().union(*jobs) - set(words):
                count = having([*words, implied])
                if count >= max(10, 0.02 * len(jobs)) and 2 * count >= having(words):
                    confidence = count / having(words)
                    expected[" ".join(words), implied] = (count, pytest.approx(confidence), pytest.approx(confidence * len(jobs) / having([implied])))
    got = {(r["words"], r["implied"]): (r["count"], r["confidence"], r["lift"]) for r in skills.skill_rules(spark, str(tmp_path)).collect()}
    assert expected and got == expected
    spark.createDataFrame([], SCHEMAS["job_postings"]).write.parquet(f"{tmp_path}/none/job_postings.parquet")
    assert skills.skill_rules(spark, f"{tmp_path}/none").count() == 0


def test_word_sets_of_any_size_grow_from_lists(spark):
    """Twelve words that ten jobs share have 4095 sets; no task builds a tree of all jobs."""
    shared = [f"w{i:02}" for i in range(12)]
    jobs = spark.createDataFrame([(i, shared + [f"x{i}"]) for i in range(10)] + [(10, ["w03", "w07"]), (11, ["z"])], "job_id long, skills array<string>")
    found = skills.word_sets(jobs, 12, 10)
    assert "PrefixSpan" in found.rdd.toDebugString().decode()
    got = {tuple(r["items"]): r["freq"] for r in found.collect()}
    assert got == {words: 11 if set(words) <= {"w03", "w07"} else 10 for k in range(1, 13) for words in itertools.combinations(shared, k)}


def test_skill_rules_of_odd_postings(spark, tmp_path):
    """Missing, empty and repeated texts, and postings without a job, which count as one job."""
    texts = ["weld cut"] * 12 + [None, "", " , ", "the a"] * 3
    rows = [_posting(i, "External", None, preferred_skills=t) for i, t in enumerate(texts)] * 2
    rows += [_posting(None, "External", None, preferred_skills=t) for t in ("weld", "saw", None)]
    spark.createDataFrame(rows, SCHEMAS["job_postings"]).write.parquet(f"{tmp_path}/job_postings.parquet")
    got = sorted(map(tuple, skills.skill_rules(spark, str(tmp_path)).collect()))
    assert got == [("cut", "weld", 12, 1.0, pytest.approx(1.0)), ("weld", "cut", 12, pytest.approx(12 / 13), pytest.approx(1.0))]
