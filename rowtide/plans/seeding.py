"""Generating shop rows to seed source tables for capture tests and demos.

Every generated value is a function of ``(seed, table, id, field)`` through
``xxhash64``, so a seed reproduces the same rows however Spark splits the
work. Money follows the seeder's rules: price uniform on 5 to 200, amount
uniform on 10 to 500, both rounded to 2 places.
"""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.numbering import number_rows
from rowtide.session import cut_lineage, read_table
from rowtide.sources import tables as tb

TABLES = ("customers", "products", "orders")
# Money bounds of generated rows: (column, low, high) per table.
MONEY = {"products": ("price", 5.0, 200.0), "orders": ("amount", 10.0, 500.0)}
CLOCK = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SPAN_S = 30 * 86_400
_UNIT = float(1 << 53)


def uniform(seed: int, tbl: str, field: str, key: Column) -> Column:
    """A value uniform on [0, 1) that depends only on seed, table, field and key."""
    h = F.xxhash64(F.lit(seed), F.lit(tbl), F.lit(field), key)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT))


def money(seed: int, tbl: str, key: Column) -> Column:
    _, low, high = MONEY[tbl]
    return F.round(F.lit(low) + uniform(seed, tbl, "money", key) * F.lit(high - low), 2) \
        .cast("decimal(10,2)")


def _moment(seed: int, tbl: str, field: str, key: Column, clock: dt.datetime) -> Column:
    secs = F.floor(uniform(seed, tbl, field, key) * F.lit(SPAN_S))
    return F.timestamp_seconds(F.lit(int(clock.timestamp())) + secs)


def generate_rows(spark: SparkSession, tbl: str, n: int, seed: int = 0, first_id: int = 1,
                  clock: dt.datetime = CLOCK) -> DataFrame:
    """``n`` rows of ``tbl`` with ids ``first_id .. first_id + n - 1`` (orders without parents)."""
    ids = spark.range(first_id, first_id + n).select(F.col("id").cast("int").alias("id"))
    k = F.col("id")
    created = _moment(seed, tbl, "created_at", k, clock)
    common = [created.alias("created_at"), created.alias("updated_at")]
    if tbl == "customers":
        name = F.concat(F.lit("Customer "), k.cast("string"))
        return ids.select(
            k, name.alias("name"),
            F.concat(F.pmod(F.xxhash64(F.lit(seed), k), F.lit(9000)) + 100,
                     F.lit(" Market Street")).alias("address"),
            F.concat(F.lit("555-"), F.lpad((F.pmod(F.xxhash64(F.lit(seed), F.lit("phone"), k),
                                                   F.lit(10000))).cast("string"), 4, "0"))
             .alias("phone_number"),
            F.concat(F.lit("customer"), k.cast("string"), F.lit("@example.com")).alias("email"),
            *common)
    if tbl == "products":
        return ids.select(k, F.concat(F.lit("Product "), k.cast("string")).alias("name"),
                          money(seed, tbl, k).alias("price"), *common)
    if tbl == "orders":
        return ids.select(k, _moment(seed, tbl, "order_date", k, clock).alias("order_date"),
                          money(seed, tbl, k).alias("amount"), *common)
    raise ValueError(f"no generator for table {tbl!r}")


def assign_foreign_keys(children: DataFrame, parents: DataFrame, fk: str, parent_key: str,
                        seed: int = 0, scope: list[str] | None = None,
                        child_key: str = "id") -> DataFrame:
    """Give every child a ``fk`` drawn uniformly, with replacement, from its scope's parents.

    Parents are numbered ``0 .. n-1`` per scope without a global window; each
    child hashes ``(seed, scope, child_key)`` to an index below its scope's
    ``n`` and joins to that parent. A scope without parents is an error.
    """
    if not scope:
        out = assign_foreign_keys(children.withColumn("_scope", F.lit(0)),
                                  parents.withColumn("_scope", F.lit(0)), fk, parent_key, seed,
                                  ["_scope"], child_key)
        return out.drop("_scope")
    keyed = parents.select(*scope, F.col(parent_key).alias("_parent")).distinct()
    numbered = number_rows(keyed, ["_parent"], "_parent", "_pick", start=0, groups=scope)
    sizes = keyed.groupBy(*scope).agg(F.count("*").alias("_n"))
    lost = children.join(sizes, scope, "left_anti").select(*scope).distinct().limit(5).collect()
    if lost:
        raise ValueError(f"no parents for {', '.join(str(tuple(r)) for r in lost)}")
    h = F.xxhash64(F.lit(seed), F.lit(fk), *[F.col(c) for c in scope], F.col(child_key))
    picked = children.join(sizes, scope, "inner").withColumn("_pick", F.pmod(h, F.col("_n")))
    return (picked.join(numbered, [*scope, "_pick"], "inner")
                  .withColumnRenamed("_parent", fk).drop("_pick", "_n"))


def generate_tables(spark: SparkSession, folder: str, n: int = 10,
                    tables: tuple[str, ...] = TABLES, seed: int = 0) -> DataFrame:
    """``n`` generated rows per table: ``tbl, id`` and the money value (null for customers).

    Customers and products get the columns and types of the folder's own tables.
    """
    shapes = {"customers": read_table(spark, folder, "customer_extracts").drop("server", "extract_date"),
              "products": read_table(spark, folder, "shop_products").drop("server")}
    parts = []
    for tbl in tables:
        rows = generate_rows(spark, tbl, n, seed)
        if tbl in shapes:
            rows = rows.select([F.col(f.name).cast(f.dataType) for f in shapes[tbl].schema])
        value = F.col(MONEY[tbl][0]) if tbl in MONEY else F.lit(None).cast("decimal(10,2)")
        parts.append(rows.select(F.lit(tbl).alias("tbl"), "id", value.alias("money")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_products(spark: SparkSession, folder: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """``n`` order rows per server of the product table, each given one of its products."""
    products = read_table(spark, folder, "shop_products")
    servers = products.select("server").distinct()
    children = servers.select("server", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("id"))
    return assign_foreign_keys(children, products, "product_id", "id", seed, ["server"]) \
        .select("server", "id", "product_id")


class EmptyParent(ValueError):
    """Orders cannot be generated, as a table that they refer to has no rows."""


def _next_id(spark: SparkSession, target, tbl: str) -> int:
    top = tb.read_table(spark, target, tbl, ["id"]).agg(F.max("id")).first()[0]
    return (top or 0) + 1


def seed_source_tables(spark: SparkSession, target, n: int = 10, seed: int = 0,
                       tables: tuple[str, ...] = TABLES, clock: dt.datetime = CLOCK) -> DataFrame:
    """Create missing shop tables, append ``n`` generated rows to each, return the new orders.

    Ids continue from each table's largest id. Orders draw their customer and
    product ids from the parent tables as they stand after this run's parent
    rows, so every reference exists. All rows are generated before the first
    append. A table that cannot be read or written gets a warning and no rows;
    the others are filled all the same. An empty parent table is an error.
    """
    report = tb.ensure_tables(spark, target, {t: tb.SHOP_SPECS[t] for t in TABLES})
    failed = {r["tbl"]: r["error"] for r in report.collect() if r["status"] == "failed"}
    staged: dict[str, DataFrame] = {}

    def orders_with_parents() -> DataFrame:
        orders = generate_rows(spark, "orders", n, seed, _next_id(spark, target, "orders"), clock)
        for fk, parent in (("customer_id", "customers"), ("product_id", "products")):
            current = tb.read_table(spark, target, parent, ["id"])
            if parent in staged:
                current = current.unionByName(staged[parent].select("id"))
            if current.limit(1).count() == 0:
                raise EmptyParent(f"parent table {parent!r} is empty")
            orders = assign_foreign_keys(orders, current, fk, "id", seed)
        return orders.select(*tb.spark_schema(tb.SHOP_SPECS["orders"]).fieldNames())

    for tbl in ("customers", "products", "orders"):
        if tbl in tables and tbl not in failed:
            try:
                rows = orders_with_parents() if tbl == "orders" else generate_rows(
                    spark, tbl, n, seed, _next_id(spark, target, tbl), clock)
                staged[tbl] = cut_lineage(rows)
            except EmptyParent:
                raise
            except Exception as exc:  # reported below, so that the other tables still get rows
                failed[tbl] = str(exc)
    for tbl in list(staged):
        try:
            tb.write_table(staged[tbl], target, tbl)
        except Exception as exc:
            failed[tbl] = str(exc)
            del staged[tbl]
    for tbl, error in failed.items():
        warnings.warn(f"table {tbl} got no rows: {error}", stacklevel=2)
    if "orders" not in staged:
        return spark.createDataFrame([], tb.spark_schema(tb.SHOP_SPECS["orders"]))
    first = _first_written(staged["orders"])
    return tb.read_table(spark, target, "orders").where(F.col("id") >= F.lit(first))


def _first_written(orders: DataFrame) -> int:
    return orders.agg(F.min("id")).first()[0]


def read_products(spark: SparkSession, folder: str, partitions: int = 4) -> DataFrame:
    """``server, id, price`` of every product row, scanned in parallel partitions."""
    return tb.read_table(spark, folder, "shop_products.parquet", ["server", "id", "price"],
                         partition_column="id", lower=1, upper=1000, partitions=partitions)


# Equivalent SQL of ``read_products`` over the tables registered as views.
READ_PRODUCTS_SQL = "SELECT server, id, price FROM shop_products"
