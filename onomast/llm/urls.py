"""Allow and block verdicts for web addresses.

Rules come first: a rule names a host and the start of a path, fits the host and
all its subdomains, and the longest fitting rule decides. Addresses without a
rule are judged by gradient-boosted trees over lexical features (lengths, path
depth, digit ratio, character entropy, parameter count and statistics of the
host's ending), trained from labelled addresses. An ending's statistics count hosts,
and leave out the host of the address that the trees learn from.

Everything runs as SQL expressions and MLlib on the JVM.

* A null address, or one without ``://``, has an empty host and path and fits no rule.
* Repeated addresses are judged alike; extra columns are ignored by the model.
* Without labelled addresses of both kinds, addresses without a rule get the only
  known verdict, or ``allow``.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The labelled addresses that a model is fitted on, at most; drawn by a hash of the address.
MAX_LABELLED = 20_000
FEATURES = ["length", "host_length", "host_depth", "depth", "digits", "hyphens", "entropy", "parameters", "ending_known", "ending_blocked"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address, as written."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule (``host/path``) that fits, or null. For rule lists of up to some hundreds."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    n = F.length(text)
    letters = F.array_distinct(F.split(text, ""))
    share = F.transform(letters, lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n)
    return F.when(n > 0, F.aggregate(share, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))).otherwise(0.0)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the features of ``url``, ``host`` and ``path``, and the host's ``ending``."""
    url = F.coalesce("url", F.lit(""))
    n = F.greatest(F.length(url), F.lit(1))
    return urls.select(
        "*",
        F.length(url).alias("length"),
        F.length("host").alias("host_length"),
        F.size(F.split("host", r"\.")).alias("host_depth"),
        (F.length("path") - F.length(F.translate("path", "/", ""))).alias("depth"),
        ((F.length(url) - F.length(F.translate(url, "0123456789", ""))) / n).alias("digits"),
        (F.length("host") - F.length(F.translate("host", "-", ""))).alias("hyphens"),
        _entropy(url).alias("entropy"),
        (F.length(url) - F.length(F.translate(url, "&=", ""))).alias("parameters"),
        F.substring_index("host", ".", -1).alias("ending"),
    )


def judge(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """``key``, ``host``, ``path`` and the model's ``verdict`` for each address.

    ``urls`` has ``key``, ``url``, ``host`` and ``path``; ``labelled`` has
    ``url``, ``host``, ``path`` and ``blocked`` (0 or 1).
    """
    sizes = {r["blocked"]: r["count"] for r in labelled.groupBy("blocked").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        only = "block" if sizes.get(1) else "allow"
        return urls.select("key", "host", "path", F.lit(only).alias("verdict"))
    hosts = labelled.groupBy("host").agg(F.avg("blocked").alias("host_blocked"))
    endings = (
        hosts.groupBy(F.substring_index("host", ".", -1).alias("ending"))
        .agg(F.count(F.lit(1)).alias("ending_hosts"), F.sum("host_blocked").alias("ending_bad"))
    )

    def assembled(rows: DataFrame) -> DataFrame:
        """Rows with ``host_blocked`` belong to a labelled host, which their ending's statistics leave out."""
        rows = lexical_features(rows).join(endings, "ending", "left")
        others = F.coalesce(F.col("ending_hosts") - F.col("host_blocked").isNotNull().cast("int"), F.lit(0))
        bad = F.coalesce(F.col("ending_bad") - F.coalesce("host_blocked", F.lit(0.0)), F.lit(0.0))
        rows = rows.withColumns({"ending_known": F.log1p(others), "ending_blocked": (bad + 1) / (others + 2)})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)

    share = min(1.0, MAX_LABELLED / sum(sizes.values()))
    drawn = labelled.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < share * 1e6)
    examples = assembled(drawn.join(hosts, "host")).select("features", F.col("blocked").cast("double").alias("label")).coalesce(4)
    trees = GBTClassifier(maxIter=12, maxDepth=4, maxBins=32, seed=42, cacheNodeIds=False)
    model = trees.fit(examples)
    verdict = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    return model.transform(assembled(urls.withColumn("host_blocked", F.lit(None).cast("double")))).select("key", "host", "path", verdict.alias("verdict"))


def verdicts(pages: DataFrame, block: list[str], allow: list[str], key: str = "page_id") -> DataFrame:
    """``key``, ``host``, ``path``, the deciding ``rule`` (or null) and the ``verdict`` of every row.

    The addresses that the rules decide are the labelled ones that the trees learn from.
    """
    host, path = host_and_path(F.col("url"))
    known = pages.select(F.col(key).alias("key"), "url", host.alias("host"), path.alias("path"))
    known = known.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*block, *allow]))
    by_rule = known.where("rule IS NOT NULL").withColumn("verdict", F.when(F.col("rule").isin(block), "block").otherwise("allow"))
    labelled = by_rule.select("url", "host", "path", (F.col("verdict") == "block").cast("int").alias("blocked"))
    judged = judge(known.where("rule IS NULL"), labelled).withColumn("rule", F.lit(None).cast("string"))
    columns = [F.col("key").alias(key), "host", "path", "rule", "verdict"]
    return by_rule.select(*columns).unionByName(judged.select(*columns))
