"""Changes to what has already been captured: erased persons and undone periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERSONAL = ("name", "address", "phone_number", "email")


def erase_deleted(changes: DataFrame, keys: list[str], fields: tuple[str, ...] = PERSONAL) -> DataFrame:
    """``changes`` with ``erased``, and without personal data up to each row's last delete.

    A change is erased if its row was deleted at the same or a later ``seq``;
    then ``fields`` are null in both images. Changes after the last delete
    belong to a new owner of the key and stay. No change is lost, and neither
    repeats nor the order of arrival matter.
    """
    deletes = changes.where("op = 'd'").groupBy(*keys).agg(F.max("seq").alias("_deleted"))
    marked = changes.join(deletes, keys, "left").withColumn(
        "erased", F.coalesce(F.col("seq") <= F.col("_deleted"), F.lit(False)))
    for side in ("before", "after"):
        types = {f.name: f.dataType for f in changes.schema[side].dataType.fields}
        image = F.col(side)
        for field in fields:
            if field in types:
                image = image.withField(field, F.lit(None).cast(types[field]))
        marked = marked.withColumn(side, F.when(F.col("erased") & F.col(side).isNotNull(), image).otherwise(F.col(side)))
    return marked.drop("_deleted")


def roll_back(changes: DataFrame, keys: list[str], from_ms: int, to_ms: int) -> DataFrame:
    """The changes that return rows to how they stood before a period: ``op, before, after``.

    The period holds the changes with ``from_ms <= ts_ms < to_ms``. The image
    before its first change of a row is the good one, the image after its last
    the bad one; rows on which both agree need no change. ``changed_since``
    marks rows with a change of a higher ``seq`` than their last in the period.
    Per row only the first and last change are kept while they are gathered.
    """
    within = (F.col("ts_ms") >= from_ms) & (F.col("ts_ms") < to_ms)
    ends = changes.groupBy(*keys).agg(
        F.min(F.when(within, F.struct("seq", "before"))).alias("first"),
        F.max(F.when(within, F.struct("seq", "after"))).alias("last"), F.max("seq").alias("newest"))
    good, bad = F.col("first.before"), F.col("last.after")
    op = F.when(good.isNull(), "d").when(bad.isNull(), "c").otherwise("u")
    return (ends.where(F.col("first").isNotNull() & ~good.eqNullSafe(bad))
                .select(*keys, op.alias("op"), bad.alias("before"), good.alias("after"),
                        (F.col("newest") > F.col("last.seq")).alias("changed_since")))
