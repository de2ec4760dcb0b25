"""Which page addresses to keep: by rules, and by gradient-boosted trees where no rule fits.

The trees see how an address is written: its length, depth, digits, entropy and
parameters, and how common its suffix is. They learn from the addresses that rules decide.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.operators.broadcast import broadcast_if_small
from coverwise.session import run_dir, stored
from coverwise.sources.tables import read_table

# Addresses that the trees learn from, at most.
TRAINING_ROWS = 50_000
TREES = 10
DEPTH = 4

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

FEATURES = ("length", "host_length", "depth", "digit_share", "entropy", "parameters", "hyphens", "host_parts", "suffix_length", "suffix_pages")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both are empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent of it and the start of the path, or null."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(f"/{start}"))
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def with_features(pages: DataFrame, folder: str) -> DataFrame:
    """Add the ``FEATURES`` of ``url``, ``host`` and ``path`` as one vector column."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    letters = F.array_distinct(F.split(url, ""))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    suffix = F.substring_index("host", ".", -1)
    common = stored(pages.groupBy(suffix.alias("_suffix")).agg(F.count("*").alias("_pages")), f"{folder}/suffixes")
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    features = {
        "length": F.length(url), "host_length": F.length("host"), "depth": count(F.col("path"), "/"), "digit_share": count(url, "[0-9]") / size,
        "entropy": entropy, "parameters": count(url, "[?&][^=&#]+="), "hyphens": count(F.col("host"), "-"), "host_parts": count(F.col("host"), r"\."),
        "suffix_length": F.length(suffix), "suffix_pages": F.log1p("_pages"),
    }
    joined = pages.join(broadcast_if_small(common, 100), suffix == F.col("_suffix"))
    described = joined.select(*pages.columns, *[f.cast("double").alias(f"_{name}") for name, f in features.items()])
    return VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="_features").transform(described).select(*pages.columns, "_features")


def judge_urls(pages: DataFrame, folder: str, rules: dict[str, str] = RULES) -> DataFrame:
    """Add to ``pages`` its ``host``, ``path``, the deciding ``rule`` (null if none fits) and the ``verdict``, allow or block.

    Where no rule fits, the trees decide. They learn from ``TRAINING_ROWS`` addresses with a
    rule at most, chosen by a hash. If all of these have one verdict, the rest get it
    too; if there are none, the rest are allowed. Columns with these names are replaced.
    """
    base = pages.drop("host", "path", "rule", "verdict")
    host, path = url_parts(F.col("url"))
    parts = base.withColumns({"host": host, "path": path})
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    given = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule")) if rules else F.lit(None).cast("string")
    described = with_features(ruled, folder)
    known = described.where("rule is not null").select("_features", (given == "block").cast("double").alias("label"), F.xxhash64("url").alias("draw"))
    known = stored(known.orderBy("draw").limit(TRAINING_ROWS).drop("draw"), f"{folder}/training")
    kinds = [row["label"] for row in known.select("label").distinct().collect()]  # two at most
    if len(kinds) < 2:
        judged, block = described, F.lit(kinds == [1.0])
    else:
        trees = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_block", maxIter=TREES, maxDepth=DEPTH, seed=1)
        judged, block = trees.fit(known).transform(described), F.col("_block") == 1
    return judged.withColumn("verdict", F.coalesce(given, F.when(block, "block").otherwise("allow"))).select(*base.columns, "host", "path", "rule", "verdict")


def run_judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, judged by its address."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), run_dir(spark, "urls"))
