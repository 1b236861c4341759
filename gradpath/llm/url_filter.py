"""Decides by their address which web pages a crawl keeps.

A short list of rules comes first.  A logistic regression on hashed character
runs of host and path, trained from a small table of labelled addresses, judges
the rest.  Only built-in functions and ``pyspark.ml`` take part, and no step
shuffles the addresses.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradpath.llm.documents import read_table

GRAM_SIZES = (3, 4, 5)
HASHED_FEATURES = 1 << 16
BLOCK_ABOVE = 0.6  # probability of an unwanted page; in doubt a page stays

PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Made-up hosts of the two kinds, as a crawl operator would label them.  Both kinds get
# the same subdomains, endings and paths, so that only the names tell them apart.
BLOCKED_NAMES = """
ads adserver ads-media adclick adtracker tracker track-pixel popup-ads affiliate-track tracking-hub
casino online-casino casino-royal lucky-casino big-win win-jackpot slots-jackpot poker-win free-spins
bets sports-bets bet-now betting-tips free-casino free-money free-gifts free-prizes winbets
pills buy-pills cheap-meds cheap-viagra diet-pills pharmacy-cheap generic-pills cheap-watches
adult adult-chat adult-dating xxx-videos sex-cams porn-tube x-rated hot-adult
spam spam-links link-farm seo-spam spam-blog content-farm traffic-farm spam-offers
malware free-cracks warez phishing-login keygen-serial torrent-crack
""".split()
ALLOWED_NAMES = """
news daily-news travel garden library museum university school weather recipes cooking health-service
science journal encyclopedia dictionary citycouncil railway writers theatre software developers
thehouse thenorth thatplace thestation nation mention tradition stationery thinkers theorem rhetoric
authentic farmers letters doors-and-windows freedom orchestra football-club bank hospital photography
architecture astronomy poetry local-paper open-courses bird-watching post-office thread thirteen
another together weathering northern eastern information education section station addition leather
""".split()
_SUBDOMAINS = ("", "www.", "m.", "blog.")
_ENDINGS = ("example.com", "example.org", "example.net")
_PATHS = ("/", "/en/4711", "/de/start/", "/fr/12.html", "/es/noticias", "/shop/item", "/article/2024/spring")


def labelled_addresses(spark: SparkSession) -> DataFrame:
    """(url, blocked) of the made-up hosts above, each on four subdomains."""
    rows = [
        (f"https://{sub}{name}.{_ENDINGS[(i + j) % len(_ENDINGS)]}{_PATHS[(i + j) % len(_PATHS)]}", blocked)
        for names, blocked in ((BLOCKED_NAMES, 1.0), (ALLOWED_NAMES, 0.0))
        for i, name in enumerate(names) for j, sub in enumerate(_SUBDOMAINS)
    ]
    return spark.createDataFrame(rows, "url string, blocked double").coalesce(1)


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty if ``url`` is null or has no ``://``."""
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _with_grams(addresses: DataFrame) -> DataFrame:
    """Adds the hashed character runs of host and path, which begin and end with marks of their own."""
    letters = F.split(F.concat(F.lit("^"), "host", F.lit("$"), "path", F.lit("$")), "")

    def runs(size: int) -> Column:
        """All runs of ``size`` letters; a text that is too short is one run."""
        starts = F.sequence(F.lit(0), F.greatest(F.size("_letters") - size, F.lit(0)))
        return F.transform(starts, lambda k: F.concat_ws("", *(F.get("_letters", k + i) for i in range(size))))

    grams = F.flatten(F.array(*map(runs, GRAM_SIZES)))
    hashed = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=HASHED_FEATURES, binary=True)
    return hashed.transform(addresses.withColumn("_letters", letters).withColumn("_grams", grams))


def fit_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fits the model on ``labelled`` (url, blocked: 1 for unwanted pages, else 0).

    The table is small: it is made by hand.  Rows without a label are left out.
    """
    host, path = _host_and_path(F.col("url"))
    rows = labelled.where("blocked is not null").select(host.alias("host"), path.alias("path"), "blocked")
    return LogisticRegression(
        featuresCol="_features", labelCol="blocked", regParam=0.01, standardization=False, maxIter=50,
    ).fit(_with_grams(rows))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], model: LogisticRegressionModel) -> DataFrame:
    """``pages`` with host, path, rule and verdict (``allow`` or ``block``) of each ``url``.

    ``rules`` is a short list kept by hand and maps a host with the beginning of
    a path, like ``example.org/shop/``, to a verdict.  It holds for the host and
    all its subdomains; of several the longest decides, of equally long ones the
    first by letters.  ``rule`` is null where the model decides.  A null url, or
    one without ``://``, has an empty host and path.  Other columns are kept,
    except those named like the four new ones, which are replaced.
    """
    kept = [name for name in pages.columns if name.lower() not in ("host", "path", "rule", "verdict")]
    host, path = _host_and_path(F.col("url").cast("string"))
    addresses = pages.select(F.struct(*kept).alias("_page"), host.alias("host"), path.alias("path"))

    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        own = (F.col("host") == domain) | F.col("host").endswith(f".{domain}")
        return own & F.col("path").startswith(slash + start)

    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    rule = F.coalesce(F.lit(None).cast("string"), *(F.when(fits(rule), F.lit(rule)) for rule in ordered))
    ruled = F.coalesce(F.lit(None).cast("string"), *(F.when(F.col("rule") == x, F.lit(rules[x])) for x in ordered))
    judged = model.transform(_with_grams(addresses).withColumn("rule", rule))
    blocked = vector_to_array("probability")[1] > BLOCK_ABOVE
    return judged.select(
        "_page.*", "host", "path", "rule",
        F.coalesce(ruled, F.when(blocked, "block").otherwise("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES, fit_url_model(labelled_addresses(spark)))
