"""Allow and block rules for URLs, looked up by hashed host and path expressions.

Each URL is expanded into the hosts and path beginnings that a rule could name.
The expressions meet the rules on the first bytes of their digests; the full
digests then confirm a match and the most specific rule decides.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hex digits of a digest that rules and expressions are joined on.
SHORT = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``(verdict, host, path)`` rules as a table."""
    columns = zip(*rules, strict=True) if rules else [[], [], []]
    table = pa.table([pa.array(c, pa.string()) for c in columns], ["verdict", "host", "path"])
    return spark.createDataFrame(table, "verdict string, host string, path string")


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    A rule fits its host and all subdomains if the URL's path begins with the
    rule's. The longest rule wins; of equally long ones that with the longer
    host, then a block. Without a rule the verdict is ``default``. URLs that are
    null or have no ``://`` have an empty host and path. Existing columns of
    these names are replaced; repeated rows stay.

    Only expressions as deep and as long as some rule are made. Each different
    host and path is judged once, and the answers are joined back.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null").distinct()
    shape = rules.agg(F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path")),
                      F.max(F.length("path"))).first()
    depths, lengths, longest = sorted(shape[0]), sorted(shape[1]), shape[2] or 0
    pages = pages.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
    if not depths:
        return pages.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(default))
    address = F.concat("host", F.lit("\n"), F.left("path", F.lit(longest)))
    seen = pages.select("host", F.left("path", F.lit(longest)).alias("path")).distinct()
    digest = F.sha2(F.concat("host", F.lit("\n"), "path"), 256)

    hosts = F.array(*[F.when(F.size(F.split("host", r"\.")) >= n, F.substring_index("host", ".", -n)) for n in depths])
    paths = F.array(*[F.when(F.length("path") >= n, F.left("path", F.lit(n))) for n in lengths])
    asked = (seen.withColumn("address", address)
             .select("address", F.explode(F.array_compact(hosts)).alias("host"), "path")
             .select("address", "host", F.explode(F.array_compact(paths)).alias("path"))
             .select("address", digest.alias("digest")).withColumn("short", F.left("digest", F.lit(SHORT))))
    known = (rules.withColumn("full", digest).withColumn("short", F.left("full", F.lit(SHORT)))
             .select("short", "full", F.struct(
                 F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
                 (F.col("verdict") == "block").alias("blocks"), F.concat("host", "path").alias("rule"),
                 "verdict").alias("found")))
    judged = (asked.join(known, "short").where("digest = full")
              .groupBy(F.sha2("address", 256).alias("key")).agg(F.max("found").alias("found"), F.first("address").alias("address")))
    return (pages.drop("rule", "verdict").withColumn("address", address)
            .join(judged.select("address", "found"), "address", "left")
            .withColumn("rule", F.col("found.rule"))
            .withColumn("verdict", F.coalesce("found.verdict", F.lit(default))).drop("address", "found"))
