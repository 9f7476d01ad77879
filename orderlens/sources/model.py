"""The stored model: table schemas, typed reads and the common order sets.

Tables are Parquet files (or folders of them) named after the table under one root folder.
They are always read with their documented schema; a file whose columns or types differ
fails the read instead of being silently coerced.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.text import region_key

S, D, I, L = T.StringType(), T.DateType(), T.IntegerType(), T.LongType()
MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(("order_id", S), ("customer_id", S), ("order_ts", D),
                           ("product_id", S), ("product_name", S), ("usd_price", MONEY),
                           ("order_channel", S)),
    "shop_customers": _schema(("user_id", S), ("country_code", S), ("is_loyalty_member", I),
                              ("marketing_channel", S), ("account_creation_method", S)),
    "order_status": _schema(("order_id", S), ("ship_ts", D), ("delivery_ts", D),
                            ("refund_ts", D), ("is_refunded", I), ("days_till_delivery", I)),
    "geo_lookup": _schema(("country_code", S), ("country_name", S), ("region", S)),
    "country_lookup": _schema(("alpha3", S), ("alpha2", S)),
    "product_lookup": _schema(("raw_name", S), ("product_name", S), ("product_id", S),
                              ("tier", S)),
    # Raw feeds: load metadata is typed, every payload column is text as sent.
    "landing_orders": _schema(("batch_id", L), ("ingested_at", TS), ("order_id", S),
                              ("customer_id", S), ("order_ts", S), ("product_id", S),
                              ("product_name", S), ("usd_price", S), ("order_channel", S)),
    "landing_status": _schema(("batch_id", L), ("updated_at", TS), ("order_id", S),
                              ("ship_ts", S), ("delivery_ts", S), ("refund_ts", S),
                              ("is_refunded", I)),
    "landing_customers": _schema(("batch_id", L), ("updated_at", TS), ("user_id", S),
                                 ("country_code", S), ("is_loyalty_member", I),
                                 ("marketing_channel", S), ("account_creation_method", S)),
}

MODEL_TABLES = ("shop_orders", "shop_customers", "order_status",
                "geo_lookup", "country_lookup", "product_lookup")

#: What a table of single orders holds of their status and customers. Two of these columns are never
#: NULL in the stored tables, so they tell whether an order has a status row and a known customer.
STATUS_COLS = ("is_refunded", "days_till_delivery")
CUSTOMER_COLS = ("country_code", "is_loyalty_member", "marketing_channel", "account_creation_method")
HAS_STATUS, KNOWN_CUSTOMER = "is_refunded IS NOT NULL", "is_loyalty_member IS NOT NULL"


class ModelFolder(str):
    """A model folder whose orders are also stored once each, with their status and customer values.

    ``orders`` names that table. The analyses take a ``ModelFolder`` in place of a folder name and
    then neither shuffle orders to remove repeats nor join them to their status and customers. If the
    table is stored by order month, they read only the months that they ask for.
    """

    orders: str

    def __new__(cls, root: str, orders: str) -> ModelFolder:
        folder = super().__new__(cls, root)
        folder.orders = orders
        return folder


class SchemaMismatch(ValueError):
    """A stored table does not have the documented columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, expected: T.StructType, name: str) -> None:
    have = {f.name.lower(): f.dataType for f in found.fields}
    want = {f.name.lower(): f.dataType for f in expected.fields}
    if have != want:
        missing = sorted(set(want) - set(have))
        extra = sorted(set(have) - set(want))
        wrong = sorted(c for c in set(want) & set(have) if want[c] != have[c])
        raise SchemaMismatch(f"{name}: missing {missing}, unexpected {extra}, "
                             f"wrong type {[(c, have[c].simpleString()) for c in wrong]}")


# Tables whose stored schema has been checked, keyed by path and the file's modification
# time; reading the footer costs a Spark job, so each version of a file is checked once.
_CHECKED: set[tuple[str, float | None]] = set()


def _version(path: str) -> float | None:
    try:
        return os.stat(path).st_mtime
    except OSError:
        return None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its documented schema, failing on any mismatch."""
    path = table_path(root, name)
    expected = SCHEMAS[name]
    seen = (path, _version(path))
    if seen not in _CHECKED or seen[1] is None:
        check_schema(spark.read.parquet(path).schema, expected, name)
        _CHECKED.add(seen)
    return spark.read.schema(expected).parquet(path)


def year_range(*years: int, day: str = "order_ts") -> Column:
    """Orders dated in the given calendar years, as date ranges that reach the Parquet scan."""
    cond = None
    for y in years:
        part = (F.col(day) >= F.lit(dt.date(y, 1, 1))) & \
               (F.col(day) < F.lit(dt.date(y + 1, 1, 1)))
        cond = part if cond is None else cond | part
    return cond


@dataclass
class Model:
    """Typed access to the tables under one root folder.

    The helpers return the order sets the analyses share: orders with exact repeats counted
    once (the stored table repeats a few orders verbatim, and rows with the same order_id are
    copies), customers, fulfilment status and the geography lookup with its region
    normalised.
    """

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def orders(self, *cols: str, where: Column | None = None, status: tuple[str, ...] = ()) -> DataFrame:
        """Orders with exact repeats counted once, pruned to ``cols``.

        Rows with the same order_id are copies that agree on every column, so a distinct
        over the pruned columns leaves one row per order.  The filter is applied first and
        reaches the scan.  The rows are hash-partitioned on order_id before the distinct:
        that one shuffle serves the (hash-based) distinct and every later join on order_id.
        With ``status`` the orders get these columns of their status row, and orders without
        one drop out.
        """
        wanted = ["order_id"] + [c for c in cols if c != "order_id"]
        once = isinstance(self.root, ModelFolder)
        df = self.order_rows()
        if where is not None:
            df = df.where(where)
        if once:
            return (df.where(HAS_STATUS) if status else df).select(*wanted, *status)
        df = df.select(*wanted).repartition("order_id").distinct()
        return df.join(self.status(*status), "order_id") if status else df

    def order_rows(self) -> DataFrame:
        """The stored order rows, in which an order may be repeated."""
        if not isinstance(self.root, ModelFolder):
            return self.table("shop_orders")
        kinds = {f.name: f for name in ("order_status", "shop_customers", "shop_orders") for f in SCHEMAS[name]}
        names = [*SCHEMAS["shop_orders"].names, *STATUS_COLS, *CUSTOMER_COLS]
        schema = T.StructType([*[kinds[n] for n in names], T.StructField("order_month_start", D)])
        return self.spark.read.schema(schema).parquet(self.root.orders)

    def dated(self, *cols: str, years: tuple[int, ...] = (), status: tuple[str, ...] = ()) -> DataFrame:
        """Orders with an order day (optionally only in ``years``) and their order_year."""
        cond = year_range(*years) if years else F.col("order_ts").isNotNull()
        if years and isinstance(self.root, ModelFolder):  # leaves out the other months' folders
            cond &= year_range(*years, day="order_month_start")
        needed = set(cols) | {"order_ts"}
        df = self.orders(*sorted(needed), where=cond, status=status)
        return df.withColumn("order_year", F.year("order_ts"))

    def customers(self, *cols: str) -> DataFrame:
        return self.table("shop_customers").select("user_id", *cols)

    def status(self, *cols: str) -> DataFrame:
        return self.table("order_status").select("order_id", *cols)

    def geo(self, *cols: str) -> DataFrame:
        """Geography with ``region`` normalised; Spark broadcasts it by its size in bytes."""
        return self.table("geo_lookup").select(
            "country_code", *[c for c in cols if c != "region"],
            *([region_key(F.col("region")).alias("region")] if "region" in cols else []))

    def customer_keys(self, *cols: str) -> list[str]:
        """What orders are grouped by before :meth:`by_customer_geo` attaches customer values.

        That is the customer, or the values themselves if they are stored with the orders. ``cols``
        are the values needed besides the country and the membership.
        """
        if not isinstance(self.root, ModelFolder):
            return ["customer_id"]
        return list(dict.fromkeys(["country_code", "is_loyalty_member", *cols]))

    def by_customer_geo(self, per_customer: DataFrame, *geo_cols: str,
                        customer_cols: tuple[str, ...] = ()) -> DataFrame:
        """Attach customer attributes and geography to rows keyed by :meth:`customer_keys`.

        Callers pre-aggregate orders per customer first, so the shared guest account (a large
        share of all orders) is a single row here and the customer join cannot skew.
        """
        if "country_code" in per_customer.columns:
            joined = per_customer.where(KNOWN_CUSTOMER)
        else:
            cust = self.customers("country_code", *customer_cols)
            joined = per_customer.join(cust, per_customer["customer_id"] == cust["user_id"])
            joined = joined.drop("user_id")
        if geo_cols:
            joined = joined.join(self.geo(*geo_cols), "country_code")
        return joined
