"""Secrets in texts: assigned values, access identifiers, long hex strings and linked credentials.

Some parts of a credential say little on their own: a user name, an endpoint, a
random-looking word. They are reported only where parts that complete each
other stand close together in the same paragraph. Everything here is built from
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.staging import stage

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
IDENTIFIER = (r"""(?i)\b(?:access_?key_?id|client_?id|account|user_?name|user|login)["']?\x20*[:=]\x20*["']?"""
              r"""[A-Za-z0-9_.@-]{3,}""")
CREDENTIAL = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]{0,64}[0-9])(?=[a-z0-9+/_-]{0,64}[A-Z])(?=[A-Z0-9+/_-]{0,64}[a-z])"
              r"[A-Za-z0-9+/_-]{32,}={0,2}")
ENDPOINT = r"""(?i)\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp|s3)://[^\s"'<>]{4,}"""
PARAGRAPH = r"\n[\x20\t\r]*\n"

#: Kinds in reporting order, and the part of a credential that each can be.
KINDS = ["assign", "access", "hex", "identifier", "credential", "endpoint"]
PARTS = {"assign": "secret", "access": "identifier", "hex": "secret",
         "identifier": "identifier", "credential": "secret", "endpoint": "endpoint"}
BASE = KINDS[:3]
#: Characters between the starts of two parts that still belong together.
REACH = 300

SPAN = "struct<start: int, rank: int, kind: string, end: int>"


def spans_of(text: Column, kind: str, pattern: str, value: int = 0, least: int = 1) -> Column:
    """Spans of a pattern's matches whose group ``value`` has at least ``least`` characters.

    The text between matches gives their positions, in code points.
    """
    rank = KINDS.index(kind) if kind in KINDS else -1
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(value)).alias("value"))

    def step(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        kept = F.when(F.length(part["value"]) >= least, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        return F.struct(F.coalesce(end, start).alias("at"), kept.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda seen: seen["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``base`` spans (certain secrets), ``weak`` spans and ``breaks`` between paragraphs.

    ``weak`` and ``breaks`` stay empty where no secret part could complete a credential.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast(f"array<{SPAN}>")
    out = docs.withColumn("base", F.array_sort(F.concat(
        spans_of(body, "assign", ASSIGN, 2, 6), spans_of(body, "access", ACCESS, 0, 20), spans_of(body, "hex", HEX))))
    out = out.withColumn("_maybe", (F.size("base") > 0) | body.rlike(CREDENTIAL))
    out = out.withColumn("weak", F.when(F.col("_maybe"), F.concat(
        spans_of(body, "identifier", IDENTIFIER), spans_of(body, "credential", CREDENTIAL),
        spans_of(body, "endpoint", ENDPOINT))).otherwise(none))
    return out.withColumn("breaks", F.when(F.size("weak") > 0, spans_of(body, "break", PARAGRAPH))
                          .otherwise(none)).drop("_maybe")


def _role(kind: Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in PARTS.items() for x in pair])[kind]


def linked_parts(scanned: DataFrame) -> DataFrame:
    """``row, linked``: the weak spans of each row that complete a credential.

    An identifier needs a secret near it and a secret an identifier; an
    endpoint needs both. Parts are joined by interval: each is compared with
    the outermost positions per role in its own and the neighbouring stretches
    of ``REACH`` characters, so the work grows with the parts, not their pairs.
    """
    from pyspark.sql import Window

    parts = (scanned.where(F.size("weak") > 0)
             .select("row", F.explode(F.concat("base", "weak", "breaks")).alias("span")))
    reading = Window.partitionBy("row").orderBy("span.start", "span.rank", "span.end")
    parts = (parts.withColumn("scope", F.count(F.when(F.col("span.kind") == "break", 1)).over(reading))
             .where("span.kind <> 'break'")
             .select("row", "scope", "span", F.col("span.start").alias("at"), _role(F.col("span.kind")).alias("role")))
    stretch = F.floor(F.col("at") / REACH)
    ends = parts.groupBy("row", "scope", stretch.alias("stretch"), F.col("role").alias("other")).agg(
        F.min("at").alias("low"), F.max("at").alias("high"))
    near = (parts.where(F.col("span.rank") >= len(BASE))
            .withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1)))
            .join(ends, ["row", "scope", "stretch"])
            .where("role <> other and (abs(low - at) <= {0} or abs(high - at) <= {0})".format(REACH)))
    found = near.groupBy("row", "span", "role").agg(F.collect_set("other").alias("others"))
    whole = F.when(F.col("role") == "endpoint", F.size("others") == 2).otherwise(
        F.array_contains("others", F.when(F.col("role") == "secret", "identifier").otherwise("secret")))
    return found.where(whole).groupBy("row").agg(F.collect_list("span").alias("linked"))


def find_secrets(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``base`` and ``spans``: arrays of ``(start, rank, kind, end)`` by position.

    ``spans`` holds the base spans and the weak ones that complete a credential;
    positions are code points, the end is exclusive. A null text has none. The
    rows keep their other columns; existing columns ``base``, ``weak``,
    ``breaks``, ``row`` and ``spans`` are replaced. Only rows with weak parts are joined
    with what was linked; all others never leave their partition again.
    """
    scanned = scan(docs, text)
    if not keep_text:
        scanned = scanned.drop(text)
    scanned = stage(scanned.withColumn("row", F.monotonically_increasing_id()), "secret-scan")
    alone = scanned.where(F.size("weak") == 0).withColumn("spans", F.col("base"))
    joined = (scanned.where(F.size("weak") > 0).join(linked_parts(scanned), "row", "left")
              .withColumn("spans", F.when(F.col("linked").isNull(), F.col("base"))
                          .otherwise(F.array_sort(F.concat("base", "linked")))))
    columns = [c for c in scanned.columns if c not in ("row", "weak", "breaks", "spans")] + ["spans"]
    return alone.select(columns).union(joined.select(columns))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each span replaced by ``mark``; overlapping spans are replaced together."""
    def step(seen: Column, span: Column) -> Column:
        gap = F.substring(text, seen["at"] + 1, span["start"] - seen["at"])
        apart = (span["start"] >= seen["at"])
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(seen["out"], F.array(gap, F.lit(mark)))).otherwise(seen["out"]).alias("out"))

    def rest(seen: Column) -> Column:
        return F.array_join(F.concat(seen["out"], F.array(F.substring(text, seen["at"] + 1, F.length(text)))), "")

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)
