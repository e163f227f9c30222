"""Clients followed through renames: revenue over time and retention, and what they buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.functions.keys import delivery_identity
from sheetwise.operators.components import connected_components
from sheetwise.sources.tables import Tables


def clients_of_deliveries(delivery: DataFrame) -> DataFrame:
    """DeliveryId with the number and current name of its client.

    Rows of one name belong to one client, and so do rows at one place of which one ends
    the day another begins: a rename. All rows that meet there are tied to the smallest of
    them, so no pairs are built. A row without a client name is a client of its own.
    """
    rows = delivery.select("DeliveryId", "ValidFrom", "ValidTo", *delivery_identity())
    named = rows.filter(F.col("kn").isNotNull())
    by_name = named.join(named.groupBy("kn").agg(F.min("DeliveryId").alias("a")), "kn")
    place = ["ka", "kp", "day"]
    turns = named.select("DeliveryId", "ka", "kp", F.explode(F.array(
        F.struct(F.col("ValidFrom").alias("day"), F.lit(True).alias("begins")),
        F.struct(F.col("ValidTo").alias("day"), F.lit(False).alias("begins")))).alias("t"))
    turns = turns.select("DeliveryId", "ka", "kp", "t.day", "t.begins").dropna()
    met = (turns.groupBy(*place).agg(F.min("DeliveryId").alias("a"), F.bool_or("begins").alias("one"),
                                     F.bool_and("begins").alias("all"))
           .filter(F.col("one") & ~F.col("all")).select(*place, "a"))
    links = (by_name.select("a", F.col("DeliveryId").alias("b"))
             .unionByName(turns.join(met, place).select("a", F.col("DeliveryId").alias("b"))))
    found = connected_components(links).withColumnRenamed("id", "DeliveryId")
    placed = rows.join(found, "DeliveryId", "left").withColumn(
        "client", F.coalesce("component", "DeliveryId"))
    latest = placed.groupBy("client").agg(F.max(F.struct("ValidFrom", "DeliveryId", "kn")).alias("last"))
    return (placed.select("DeliveryId", "client").distinct().join(latest, "client")
            .select("DeliveryId", "client", F.col("last.kn").alias("client_key")))


def _monthly(t: Tables) -> DataFrame:
    """Orders and revenue per client and month of payment."""
    return (t.prior_fact.select("DeliveryId", "PaymentId", "TotalPrice")
            .join(t.prior_payment.select("PaymentId", F.trunc("PaymentDate", "month").alias("month")),
                  "PaymentId")
            .join(clients_of_deliveries(t.prior_delivery), "DeliveryId")
            .groupBy("client", "client_key", "month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("TotalPrice").cast("decimal(28,2)").alias("revenue")))


def client_revenue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and running revenue of each client, whatever it was called at the time."""
    upto = Window.partitionBy("client").orderBy(F.col("month").asc_nulls_first())
    return _monthly(Tables(spark, data_dir)).select(
        "client_key", "month", "orders", "revenue",
        F.sum("revenue").over(upto).cast("decimal(28,2)").alias("running_revenue"))


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clients of each starting month order again so many months later."""
    months = _monthly(Tables(spark, data_dir)).filter(F.col("month").isNotNull())
    first = F.min("month").over(Window.partitionBy("client"))
    cohorts = (months.withColumn("cohort_month", first)
               .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
               .groupBy("cohort_month", "months_since")
               .agg(F.count(F.lit(1)).alias("active_clients"),
                    F.sum("revenue").cast("decimal(28,2)").alias("revenue")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_clients"))).over(
        Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_clients", size).select(
        "cohort_month", "months_since", "cohort_clients", "active_clients", "revenue",
        (F.col("active_clients") / F.col("cohort_clients")).alias("retention"))
