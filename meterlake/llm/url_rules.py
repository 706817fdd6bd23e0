"""Judge page addresses by given rules and by mined combinations of address parts."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.joins import broadcast_if_small
from meterlake.session import reliable_checkpoint
from meterlake.sources.tables import read_table

#: Rule (host and start of the path) and its verdict.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.6
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BAD = "verdict:bad"


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of an address; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct parts of an address: host labels, path pieces, file ending."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.when(x != "", F.concat(F.lit("host:"), x)))
    pieces = F.transform(F.split(F.translate(path, UPPER, LOWER), r"[/._-]"), lambda x: F.when(x != "", F.concat(F.lit("path:"), x)))
    return F.array_distinct(F.array_compact(F.concat(labels, pieces)))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Combinations of address parts that mark bad pages, as an inverted index.

    ``labelled`` has tokens and bad (boolean).  Frequent combinations are mined
    with FP-growth; those kept end in a bad verdict with at least
    ``min_confidence``, in at least ``min_support`` of the labelled rows.

    Parts found on exactly the same rows say the same and are mined as one item:
    otherwise a single long address brings every subset of its words.  One row for
    each token that can stand for an item of a rule: token, item, rule_id,
    confidence and needed (the number of items of the rule).
    """
    if labelled.isEmpty():
        return labelled.sparkSession.createDataFrame([], "token string, item string, rule_id long, confidence double, needed int")
    numbered = labelled.withColumn("row", F.monotonically_increasing_id())
    found = reliable_checkpoint(numbered.select("row", "bad", F.explode_outer("tokens").alias("token")))
    mark = F.xxhash64("row").cast("decimal(20,0)")
    places = found.where("token is not null").groupBy("token").agg(F.count("*").alias("n"), F.sum(mark).alias("rows"))
    names = places.groupBy("n", "rows").agg(F.min("token").alias("item"))
    items = reliable_checkpoint(places.join(names, ["n", "rows"]).select("token", "item"))

    named = found.join(items, "token", "left")
    basket = F.collect_set("item")  # a null is no item
    baskets = named.groupBy("row", "bad").agg(basket.alias("items")).select(F.when(F.col("bad"), F.array_append("items", F.lit(BAD))).otherwise(F.col("items")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.array_contains("consequent", BAD))
    rule = F.xxhash64(F.array_sort("antecedent")).alias("rule_id")
    return rules.select(rule, "confidence", F.size("antecedent").alias("needed"), F.explode("antecedent").alias("item")).join(items, "item")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Allow or block every page by its address.

    Returns page_id, host, path, rule, verdict and confidence.  A given rule fits
    its host and all subdomains where the path starts like the rule's; the
    longest one decides.  Other pages are blocked if a mined rule
    (:func:`mine_rules`) fits, whose confidence is then given, else allowed.

    ``labels`` has doc_id, quality and toxic of crawled records, numbered as the
    pages are; low quality or toxic counts as bad.  Null labels teach nothing.
    A null address, or one without ``://``, has an empty host and path and is
    allowed.  Repeated pages are judged alike; no pages give no rows.
    """
    parts = pages.select("page_id", url_part(F.col("url"), 1).alias("host"), url_part(F.col("url"), 2).alias("path"))
    parts = parts.withColumn("host", F.translate("host", UPPER, LOWER))

    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, says in sorted(rules, key=lambda r: len(r[0])):
        host, start = name.split("/", 1)
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(f"/{start}"))
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, says).otherwise(verdict)

    judged = labels.where("quality is not null or toxic is not null").select(
        F.col("doc_id").alias("page_id"), (F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("bad")
    )
    mined = reliable_checkpoint(mine_rules(parts.join(judged, "page_id").select(url_tokens(F.col("host"), F.col("path")).alias("tokens"), "bad")))

    # A rule fits where each of its items is found.
    places = parts.select("host", "path").distinct()
    found = places.withColumn("token", F.explode(url_tokens(F.col("host"), F.col("path")))).join(broadcast_if_small(mined), "token")
    whole = found.groupBy("host", "path", "rule_id", "needed", "confidence").agg(F.count_distinct("item").alias("fit")).where("fit = needed")
    blocked = whole.groupBy("host", "path").agg(F.max("confidence").alias("confidence"))
    out = parts.withColumn("rule", rule).withColumn("given", verdict).join(blocked, ["host", "path"], "left")
    learned = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return out.select(
        "page_id", "host", "path", "rule", F.coalesce("given", learned).alias("verdict"), F.when(F.col("given").isNull(), F.col("confidence")).alias("confidence")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every address of ``pages``."""
    return judge_urls(read_table(spark, folder, "pages"), read_table(spark, folder, "labels"))
