"""Schemas of the staging rows and the star, and readers for a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# The 16 staging columns of an order sheet, in workbook order.
STAGING_FIELDS = [
    ("OrderNumber", T.StringType()),
    ("ClientName", T.StringType()),
    ("ProductName", T.StringType()),
    ("ProductType", T.StringType()),
    ("UnitPrice", MONEY),
    ("ProductQuantity", T.LongType()),
    ("TotalPrice", MONEY),
    ("Currency", T.StringType()),
    ("DeliveryAddress", T.StringType()),
    ("DeliveryCity", T.StringType()),
    ("DeliveryPostcode", T.StringType()),
    ("DeliveryCountry", T.StringType()),
    ("DeliveryContactNumber", T.StringType()),
    ("PaymentType", T.StringType()),
    ("PaymentBillingCode", T.StringType()),
    ("PaymentDate", T.StringType()),
]
STAGING_COLUMNS = [name for name, _ in STAGING_FIELDS]

# Every field nullable, so bad rows reach the quality checks instead of failing the read.
STAGING_SCHEMA = T.StructType(
    [T.StructField("BatchId", T.LongType()), T.StructField("SheetRow", T.LongType())]
    + [T.StructField(n, t, True) for n, t in STAGING_FIELDS]
)

SHEETS_SCHEMA = T.StructType([
    T.StructField("BatchId", T.LongType()),
    T.StructField("SourceFile", T.StringType()),
    T.StructField("Channel", T.StringType()),
    T.StructField("ReceivedAt", T.TimestampType()),
])

DELIVERY_SCHEMA = T.StructType([
    T.StructField("DeliveryId", T.LongType()),
    T.StructField("ClientName", T.StringType()),
    T.StructField("DeliveryAddress", T.StringType()),
    T.StructField("DeliveryPostcode", T.StringType()),
    T.StructField("DeliveryCity", T.StringType()),
    T.StructField("DeliveryCountry", T.StringType()),
    T.StructField("DeliveryContactNumber", T.StringType()),
    T.StructField("ValidFrom", T.DateType()),
    T.StructField("ValidTo", T.DateType()),
    T.StructField("MostRecent", T.IntegerType()),
])
DELIVERY_COLUMNS = [f.name for f in DELIVERY_SCHEMA.fields]

PRODUCT_SCHEMA = T.StructType([
    T.StructField("ProductId", T.LongType()),
    T.StructField("ProductName", T.StringType()),
    T.StructField("ProductType", T.StringType()),
    T.StructField("UnitPrice", MONEY),
])
PRODUCT_COLUMNS = [f.name for f in PRODUCT_SCHEMA.fields]

PAYMENT_SCHEMA = T.StructType([
    T.StructField("PaymentId", T.LongType()),
    T.StructField("PaymentBillingCode", T.StringType()),
    T.StructField("PaymentType", T.StringType()),
    T.StructField("PaymentDate", T.DateType()),
])
PAYMENT_COLUMNS = [f.name for f in PAYMENT_SCHEMA.fields]

FACT_SCHEMA = T.StructType([
    T.StructField("OrderNumber", T.StringType()),
    T.StructField("DeliveryId", T.LongType()),
    T.StructField("ProductId", T.LongType()),
    T.StructField("PaymentId", T.LongType()),
    T.StructField("TotalPrice", MONEY),
    T.StructField("Currency", T.StringType()),
    T.StructField("ProductQuantity", T.LongType()),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

RULES_SCHEMA = T.StructType([
    T.StructField("RuleId", T.LongType()),
    T.StructField("CheckName", T.StringType()),
    T.StructField("ColumnName", T.StringType()),
    T.StructField("ExpectedType", T.StringType()),
    T.StructField("Severity", T.StringType()),
])

STAR_SCHEMAS = {
    "fact_orders": FACT_SCHEMA,
    "dim_delivery_details": DELIVERY_SCHEMA,
    "dim_product_details": PRODUCT_SCHEMA,
    "dim_payment_details": PAYMENT_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


class Tables:
    """Lazy access to the input tables of one data folder.

    ``rows`` is the staging table (one row per received workbook row), ``sheets`` the
    received workbooks, ``prior_*`` the star as it stood before the sheets and
    ``rules`` the declarative quality rules.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def sheets(self) -> DataFrame:
        return self._read("order_sheets")

    @property
    def rows(self) -> DataFrame:
        return self._read("order_rows")

    @property
    def prior_delivery(self) -> DataFrame:
        return self._read("prior_delivery")

    @property
    def prior_product(self) -> DataFrame:
        return self._read("prior_product")

    @property
    def prior_payment(self) -> DataFrame:
        return self._read("prior_payment")

    @property
    def prior_fact(self) -> DataFrame:
        return self._read("prior_fact")

    @property
    def rules(self) -> DataFrame:
        return self._read("quality_rules")
