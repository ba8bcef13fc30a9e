"""Allowing and blocking pages by their address.

Written rules come first.  An address that none of them fits is judged by a
logistic regression on hashed character n-grams of its host and path, trained
on a small table of labelled addresses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host and path): a rule fits its host, all subdomains, and paths that begin with its own.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: Addresses worth crawling, made up for training.
GOOD_URLS = """
www.city-library.org/catalogue/history library.uni-north.edu/papers/2021 blog.marta-writes.net/2020/05/garden
news.dailyherald.com/world/europe www.weatherservice.gov/forecast/coast en.openwiki.org/wiki/Mountain
docs.pythonlang.org/3/tutorial www.cookingathome.com/recipes/bread m.thetimes-online.org/science
forum.woodworkers.net/t/joints museum.example.edu/exhibits/roman www.riverside-school.edu/about
journal.medicine-review.org/articles/12 thestar.press.net/local/council blog.therunner.org/en/training
www.bookreviews.net/fr/roman thereader.org/de/artikel recht-und-steuer.de/ratgeber/miete
www.lemondedujardin.fr/plantes/roses periodico-sur.es/cultura/cine m.thorntonhistory.org/en/77
archive.science-letters.org/vol/9 www.thistle-press.net/en/245 thermal-physics.edu/lecture/4
blog.history-of-maps.org/de/118 www.parliament.gov/debates/today help.editor-tools.org/manual/install
www.birdwatching.org/species/heron theatre-review.net/en/495 www.chess-club.org/games/1972
m.localnews.net/fr/357 openstreets.org/about/license www.astronomy-today.org/planets/mars
blog.thinking-slowly.net/en/89 www.theology-notes.org/es/380 philosophy.uni-south.edu/notes/kant
""".split()
#: Addresses of gambling, pills, link farms, trackers and the like, made up for training.
BAD_URLS = """
www.casino-royal-bonus.org/en/play best-casino.net/slots/free win-big-casino.com/jackpot
online-poker-win.net/en/14 lucky-slots-bonus.org/spin www.bet-and-win.net/odds
cheap-viagra-pills.com/buy discount-pills.org/order/now www.pills-online.net/cheap
buy-cheap-meds.com/en/450 canadian-pharmacy-cheap.net/pills ads.tracker-pixel.com/click
track.adserver.net/banner ads-click-track.org/en/532 pixel.adtrack.net/i.gif doubleads.com/track/9
spam-links-farm.org/en/728 linkfarm.net/seo/backlinks www.seo-spam-farm.com/page/1
free-backlinks-farm.org/links farm-of-spam.net/en/5 xxx-adult-video.com/free hot-adult-cams.net/live
free-porn-tube.org/watch www.xxx-girls.net/en/3 cracked-software-free.net/download/keygen
warez-download.org/crack free-keygen-serial.com/crack get-rich-quick-money.com/now
earn-money-fast.net/bitcoin crypto-double-win.org/bonus payday-loan-cheap.com/apply
replica-watches-cheap.net/buy free-iphone-winner.com/claim click-here-prize.org/win
www.casino-cheap-bets.net/fr/9 adclick-track.com/en/77 cheap-replica-bags.org/sale
""".split()

#: Character n-grams and the buckets that they are hashed into.
GRAMS, BUCKETS = (3, 4), 1 << 14


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case (A-Z); empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does."""
    def fits(rule: str) -> Column:
        site, _, start = rule.partition("/")
        return ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
    ranked = sorted(rules, key=lambda r: len(r[1]))
    return reduce(lambda shorter, r: F.when(fits(r[1]), F.struct(F.lit(r[1]).alias("rule"), F.lit(r[0]).alias("verdict")))
                  .otherwise(shorter), ranked, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _characters(host: Column, path: Column) -> Column:
    """Single characters of the address, with marks at its ends and between host and path; digits count alike."""
    return F.split(F.translate(F.concat(F.lit("<"), host, F.lit(">"), path, F.lit("<")), "123456789", "000000000"), "")


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit on ``(host, path, label)``, label 1 for addresses to block."""
    stages = [NGram(n=n, inputCol="_chars", outputCol=f"_grams{n}") for n in GRAMS]
    hashed = [HashingTF(numFeatures=BUCKETS, binary=True, inputCol=f"_grams{n}", outputCol=f"_hashed{n}") for n in GRAMS]
    joined = VectorAssembler(inputCols=[f"_hashed{n}" for n in GRAMS], outputCol="_features")
    regression = LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=50,
                                    probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction")
    chars = labelled.select("label", _characters(F.col("host"), F.col("path")).alias("_chars"))
    return Pipeline(stages=[*stages, *hashed, joined, regression]).fit(chars)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table."""
    rows = [F.struct(F.lit(f"http://{u}").alias("url"), F.lit(float(bad)).alias("label"))
            for bad, urls in ((0, GOOD_URLS), (1, BAD_URLS)) for u in urls]
    urls = spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))
    return urls.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "label")


def judge_urls(pages: DataFrame, model: PipelineModel, keep: list[str], url: str = "url", rules=RULES) -> DataFrame:
    """The columns ``keep`` with host, path, rule and verdict (``allow`` or ``block``).

    The longest fitting rule decides, else the model.  A null url or one
    without ``://`` has an empty host and path; no rule fits it.
    """
    parts = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), host_of(F.col(url)).alias("host"),
                         path_of(F.col(url)).alias("path"))
    ruled = parts.select("*", longest_rule(F.col("host"), F.col("path"), rules).alias("fit"),
                         _characters(F.col("host"), F.col("path")).alias("_chars"))
    scored = model.transform(ruled)
    blocked = vector_to_array("_probability")[1] >= 0.5
    return scored.select("kept.*", "host", "path", "fit.rule",
                         F.coalesce("fit.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's host and path, the rule that fits it, and whether it is allowed."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, train_url_model(labelled_urls(spark)), ["page_id"])
