"""Profiling and audit jobs over the staged rows and the stored dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.functions.dates import parse_payment_date, utc_date
from sheetwise.functions.keys import nk, nulls_last_key
from sheetwise.functions.windows import with_progress
from sheetwise.llm.tables import sized
from sheetwise.plans.common import (GATE_SQL, accepted_staged, sql_nk, sql_parse_date,
                                     sql_utc_date, verdicts)
from sheetwise.session import write_and_read
from sheetwise.sources.tables import STAGING_COLUMNS, Tables

NATURAL_KEY_COLUMNS = ["ClientName", "ProductName", "ProductType", "Currency",
                       "DeliveryAddress", "DeliveryPostcode", "PaymentType",
                       "PaymentBillingCode"]
TEXT_COLUMNS = ["OrderNumber", "ClientName", "ProductName", "ProductType", "Currency",
                "DeliveryAddress", "DeliveryCity", "DeliveryPostcode", "DeliveryCountry",
                "DeliveryContactNumber", "PaymentType", "PaymentBillingCode", "PaymentDate"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural-key values that differ only in case or outer spaces."""
    rows = Tables(spark, data_dir).rows
    # One narrow (column, raw value) stream with counts, reduced before grouping by key.
    melted = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"))
        for c in NATURAL_KEY_COLUMNS])).alias("e")).select("e.*").filter(F.col("raw").isNotNull())
    per_raw = melted.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("n"))
    return (per_raw.withColumn("key", nk("raw"))
            .groupBy("column_name", "key")
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"),
                 F.array_sort(F.collect_list("raw")).alias("raw_values"))
            .filter(F.col("spellings") >= 2))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column: blanks, cardinality, lengths, padding and non-ASCII values."""
    rows = Tables(spark, data_dir).rows
    melted = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
        for c in TEXT_COLUMNS])).alias("e")).select("e.*")
    per_value = melted.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("v")
    padded = v.rlike(r"^[ \t]|[ \t]$")
    non_ascii = v.rlike(r"[^\x00-\x7F]")
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count(v).cast("bigint").alias("distinct_values"),
        F.min(F.length(v)).cast("int").alias("min_length"),
        F.max(F.length(v)).cast("int").alias("max_length"),
        F.coalesce(F.sum(F.when(padded, F.col("n"))), F.lit(0)).cast("bigint").alias("padded"),
        F.coalesce(F.sum(F.when(non_ascii, F.col("n"))), F.lit(0)).cast("bigint")
        .alias("non_ascii"),
    )


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per received sheet: size, orders, blank cells, payment dates, value and clients."""
    t = Tables(spark, data_dir)
    rows = t.rows
    nulls = reduce(lambda a, b: a + b,
                   [F.col(c).isNull().cast("int") for c in STAGING_COLUMNS])
    pdate = parse_payment_date("PaymentDate")
    stats = rows.groupBy("BatchId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(nulls).cast("bigint").alias("null_cells"),
        F.min(pdate).alias("first_payment_date"),
        F.max(pdate).alias("last_payment_date"),
        F.sum("TotalPrice").cast("decimal(28,2)").alias("total_value"))
    orders = (rows.filter(F.col("OrderNumber").isNotNull()).select("BatchId", "OrderNumber")
              .distinct().groupBy("BatchId").agg(F.count(F.lit(1)).alias("distinct_orders")))
    clients = (rows.select("BatchId", nk("ClientName").alias("k")).filter(F.col("k").isNotNull())
               .distinct().groupBy("BatchId").agg(F.count(F.lit(1)).alias("clients")))
    out = (t.sheets.select("BatchId", "ReceivedAt")
           .join(stats, "BatchId", "left").join(orders, "BatchId", "left")
           .join(clients, "BatchId", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "BatchId", "ReceivedAt", F.coalesce("rows", zero).alias("rows"),
        F.coalesce("distinct_orders", zero).alias("distinct_orders"),
        F.coalesce("null_cells", zero).alias("null_cells"),
        "first_payment_date", "last_payment_date", "total_value",
        F.coalesce("clients", zero).alias("clients"))


def _row_fingerprint(cols: list[str]) -> list[Column]:
    fields = nulls_last_key(*cols)
    s = F.struct(*fields)
    return [F.xxhash64(s).cast("decimal(38,0)"), F.hash(s).cast("decimal(38,0)")]


def resent_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets whose content repeats an earlier sheet's, as senders re-send workbooks.

    A sheet's content is summarised by its row count and two independent sums of
    per-row hashes (order-independent, so a multiset fingerprint). Sheets with equal
    fingerprints are grouped and ordered by arrival.
    """
    t = Tables(spark, data_dir)
    h1, h2 = _row_fingerprint(["SheetRow"] + STAGING_COLUMNS)
    prints = t.rows.groupBy("BatchId").agg(
        F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))
    sheets = t.sheets.join(prints, "BatchId")
    w = Window.partitionBy("n", "h1", "h2").orderBy("ReceivedAt", "BatchId")
    firsts = (sheets
              .withColumn("original_batch_id", F.first("BatchId").over(w))
              .withColumn("_orig_at", F.first("ReceivedAt").over(w))
              .withColumn("_orig_file", F.first("SourceFile").over(w)))
    return (firsts.filter(F.col("BatchId") != F.col("original_batch_id"))
            .select("BatchId", "original_batch_id",
                    (F.col("SourceFile") == F.col("_orig_file")).alias("same_file"),
                    F.floor((F.unix_micros("ReceivedAt") - F.unix_micros("_orig_at"))
                            / F.lit(3_600_000_000)).cast("bigint").alias("hours_later")))


def late_rows(spark: SparkSession, data_dir: str, lag_days: int = 30) -> DataFrame:
    """Staged rows paid more than ``lag_days`` before their sheet arrived."""
    t = Tables(spark, data_dir)
    rows = (t.rows.withColumn("payment_date", parse_payment_date("PaymentDate"))
            .filter(F.col("payment_date").isNotNull())
            .join(t.sheets.select("BatchId", utc_date("ReceivedAt").alias("received_date")),
                  "BatchId"))
    days = F.datediff("received_date", "payment_date")
    return (rows.filter(days > lag_days).dropDuplicates(["BatchId", "SheetRow"])
            .select("BatchId", "SheetRow", "OrderNumber", "payment_date", "received_date",
                    days.cast("int").alias("days_late")))


def resent_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders sent more than once with different amounts."""
    t = Tables(spark, data_dir)
    version = F.struct("TotalPrice", "ProductQuantity", "Currency")
    staged = (t.rows.filter(F.col("OrderNumber").isNotNull())
              .select("OrderNumber", version.alias("v"), "BatchId", F.lit(False).alias("p")))
    prior = t.prior_fact.select("OrderNumber", version.alias("v"),
                                F.lit(None).cast("bigint").alias("BatchId"), F.lit(True).alias("p"))
    occ = staged.unionByName(prior).distinct()
    versions = occ.select("OrderNumber", "v").distinct().groupBy("OrderNumber").agg(
        F.count(F.lit(1)).alias("versions"))
    other = occ.groupBy("OrderNumber").agg(
        F.count_distinct("BatchId").alias("sheets"), F.max("p").alias("in_prior"))
    return (versions.filter(F.col("versions") >= 2).join(other, "OrderNumber")
            .select("OrderNumber", F.col("versions").cast("bigint"),
                    F.col("sheets").cast("bigint"), "in_prior"))


def product_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose staged rows disagree on type, and the type a load would keep."""
    rows = (Tables(spark, data_dir).rows.filter(F.col("ProductName").isNotNull())
            .withColumn("product_key", nk("ProductName")))
    types = (rows.select("product_key", nk("ProductType").alias("t"))
             .filter(F.col("t").isNotNull()).distinct()
             .groupBy("product_key").agg(F.array_sort(F.collect_list("t")).alias("types"))
             .filter(F.size("types") >= 2))
    others = [c for c in STAGING_COLUMNS if c not in ("UnitPrice", "OrderNumber")]
    # Few columns settle nearly every product; whole rows are compared only where those tie.
    priced = rows.filter(F.col("UnitPrice").isNotNull() & F.col("ProductType").isNotNull())
    best = F.min(F.struct((-F.col("UnitPrice")).alias("neg"), *nulls_last_key("OrderNumber")))
    first = sized(write_and_read(
        priced.groupBy("product_key").agg(best.alias("b"))
        .select(F.col("product_key").alias("_key"), (-F.col("b.neg")).alias("_price"), F.col("b._v0").alias("_order")),
        "first-rows"))
    tied = priced.join(first, (F.col("product_key") == F.col("_key")) & (F.col("UnitPrice") == F.col("_price"))
                       & F.col("OrderNumber").eqNullSafe(F.col("_order")))
    chosen = (tied.groupBy("product_key").agg(F.min(F.struct(*nulls_last_key(*others))).alias("p"))
              .select("product_key", F.col(f"p._v{others.index('ProductType')}")
                      .alias("chosen_type")))
    return types.join(chosen, "product_key", "left").select("product_key", "types",
                                                            "chosen_type")


def replay_unsafe_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets holding an internal rename or move, whose reload is not idempotent.

    Pairs are counted, never built: renames are C(m, 2) summed over places with m
    names; moves use inclusion-exclusion over identities sharing a name.
    """
    rows = Tables(spark, data_dir).rows
    ids = (rows.select("BatchId", nk("DeliveryAddress").alias("ka"),
                       nk("DeliveryPostcode").alias("kp"), nk("ClientName").alias("kn"))
           .filter(F.col("ka").isNotNull() & F.col("kp").isNotNull() & F.col("kn").isNotNull())
           .distinct())

    def pairs(keys: list[str], name: str) -> DataFrame:
        return (ids.groupBy("BatchId", *keys).agg(F.count(F.lit(1)).alias("_m"))
                .groupBy("BatchId").agg(F.sum(F.col("_m") * (F.col("_m") - 1) / 2)
                                        .cast("bigint").alias(name)))

    renames = pairs(["ka", "kp"], "renames")
    moves = (pairs(["kn"], "_all").join(pairs(["kn", "ka"], "_sa"), "BatchId")
             .join(pairs(["kn", "kp"], "_sp"), "BatchId")
             .select("BatchId", (F.col("_all") - F.col("_sa") - F.col("_sp")).alias("moves")))
    return (renames.join(moves, "BatchId")
            .filter((F.col("renames") > 0) | (F.col("moves") > 0))
            .select("BatchId", "renames", "moves"))


def out_of_order_sheets(spark: SparkSession, data_dir: str, tolerance_days: int = 7) -> DataFrame:
    """Sheets whose newest payment date lags the progress of earlier sheets."""
    t = Tables(spark, data_dir)
    content = (t.rows.groupBy("BatchId")
               .agg(F.max(parse_payment_date("PaymentDate")).alias("content_date"))
               .filter(F.col("content_date").isNotNull())
               .join(t.sheets.select("BatchId", "ReceivedAt"), "BatchId"))
    lag = F.datediff("watermark_date", "content_date")
    return (with_progress(content)
            .filter(F.col("watermark_date").isNotNull() & (lag > tolerance_days))
            .select("BatchId", "content_date", "watermark_date", lag.cast("int").alias("lag_days")))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted order rows priced more than 50% away from their product's lower median.

    The exact lower median comes from per-(product, price) counts, so only distinct
    prices of a product are ever ordered, never all its rows.
    """
    t = Tables(spark, data_dir)
    rows = (accepted_staged(t, verdicts(t))
            .filter(F.col("ProductName").isNotNull() & F.col("UnitPrice").isNotNull())
            .withColumn("product_key", nk("ProductName")))
    counts = rows.groupBy("product_key", "UnitPrice").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("product_key").orderBy("UnitPrice")
    cum = (counts.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("n", F.sum("c").over(Window.partitionBy("product_key"))))
    medians = (cum.filter(F.col("cum") >= F.ceil(F.col("n") / 2))
               .groupBy("product_key").agg(F.min("UnitPrice").alias("median_price")))
    dev = (F.col("UnitPrice") - F.col("median_price")) / F.col("median_price")
    return (rows.join(medians, "product_key")
            .filter((F.col("median_price") > 0)
                    & (F.abs(F.col("UnitPrice") - F.col("median_price"))
                       > F.col("median_price") / 2))
            .dropDuplicates(["BatchId", "SheetRow"])
            .select("BatchId", "SheetRow", "OrderNumber", "product_key", "UnitPrice",
                    "median_price", dev.cast("double").alias("deviation")))


def dimension_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight invariant checks over the stored dimensions, each with a violation count."""
    t = Tables(spark, data_dir)
    d, p, y = t.prior_delivery, t.prior_product, t.prior_payment

    def check(name: str, df: DataFrame, violations: Column) -> DataFrame:
        return df.agg(violations.cast("bigint").alias("violations")).select(
            F.lit(name).alias("check_name"), "violations")

    def extra_rows(name: str, df: DataFrame, *keys: Column) -> DataFrame:
        return check(name, df, F.count(F.lit(1)) - F.count_distinct(F.struct(*keys)))

    def gaps(df: DataFrame, id_col: str) -> DataFrame:
        # ids missing from 1..max: max minus the distinct ids inside that range.
        return df.agg((F.coalesce(F.max(id_col), F.lit(0))
                       - F.count_distinct(F.when(F.col(id_col) >= 1, F.col(id_col))))
                      .alias("g"))

    gap_total = (gaps(d, "DeliveryId").unionByName(gaps(p, "ProductId"))
                 .unionByName(gaps(y, "PaymentId"))
                 .agg(F.sum("g").cast("bigint").alias("violations"))
                 .select(F.lit("ids_consecutive").alias("check_name"), "violations"))
    parts = [
        extra_rows("delivery_identity_unique", d, nk("DeliveryAddress"),
                   nk("DeliveryPostcode"), nk("ClientName")),
        check("delivery_current_with_valid_to", d,
              F.count_if((F.col("MostRecent") == 1) & F.col("ValidTo").isNotNull())),
        check("delivery_expired_without_valid_to", d,
              F.count_if((F.col("MostRecent") == 0) & F.col("ValidTo").isNull())),
        check("delivery_flag_invalid", d,
              F.count_if(F.col("MostRecent").isNull() | ~F.col("MostRecent").isin(0, 1))),
        extra_rows("product_name_unique", p, nk("ProductName")),
        extra_rows("payment_code_unique", y, F.col("PaymentBillingCode")),
        extra_rows("payment_code_unique_normalised", y, nk("PaymentBillingCode")),
        gap_total,
    ]
    return _union(parts).withColumn("passed", F.col("violations") == 0)


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose surrogate keys point at no dimension row, per key column."""
    t = Tables(spark, data_dir)
    fact = t.prior_fact
    parts = []
    for key, dim_name, dim in (("DeliveryId", "prior_delivery", t.prior_delivery),
                               ("ProductId", "prior_product", t.prior_product),
                               ("PaymentId", "prior_payment", t.prior_payment)):
        ids = dim.select(key).filter(F.col(key).isNotNull()).distinct()
        orphans = fact.select(key).join(ids, key, "left_anti").agg(
            F.count(F.lit(1)).alias("orphans"))
        parts.append(orphans.select(F.lit(key).alias("key_column"),
                                    F.lit(dim_name).alias("dimension"),
                                    F.col("orphans").cast("bigint")))
    return _union(parts).withColumn("passed", F.col("orphans") == 0)


# ---------------------------------------------------------------- SQL of the results (DuckDB)

# Natural-key values with two or more raw spellings of one normalised key.
SPELLING_VARIANTS_SQL = f"""
WITH m AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw FROM order_rows WHERE {c} IS NOT NULL"
    for c in NATURAL_KEY_COLUMNS)})
SELECT column_name, {sql_nk("raw")} AS key, CAST(COUNT(DISTINCT raw) AS BIGINT) AS spellings,
       CAST(COUNT(*) AS BIGINT) AS rows, list_sort(list_distinct(list(raw))) AS raw_values
FROM m GROUP BY column_name, key HAVING COUNT(DISTINCT raw) >= 2"""

# Blanks, cardinality, lengths, padding and non-ASCII cells of each text column.
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls,
       CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distinct_values,
       CAST(min(length({c})) AS INTEGER) AS min_length,
       CAST(max(length({c})) AS INTEGER) AS max_length,
       CAST(COUNT(*) FILTER (WHERE regexp_matches({c}, '^[ \t]|[ \t]$')) AS BIGINT) AS padded,
       CAST(COUNT(*) FILTER (WHERE regexp_matches({c}, '[^[:ascii:]]')) AS BIGINT) AS non_ascii
FROM order_rows""" for c in TEXT_COLUMNS)

# Size, orders, blank cells, payment dates, value and clients of every received sheet.
BATCH_PROFILE_SQL = f"""
WITH r AS (SELECT *, {" + ".join(f"({c} IS NULL)::INT" for c in STAGING_COLUMNS)} AS nulls,
                  {sql_parse_date("PaymentDate")} AS pd FROM order_rows)
SELECT CAST(s.BatchId AS BIGINT) AS BatchId, s.ReceivedAt, CAST(COUNT(r.BatchId) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT r.OrderNumber) AS BIGINT) AS distinct_orders,
       CAST(COALESCE(SUM(r.nulls), 0) AS BIGINT) AS null_cells,
       min(r.pd) AS first_payment_date, max(r.pd) AS last_payment_date,
       CAST(SUM(r.TotalPrice) AS DECIMAL(28, 2)) AS total_value,
       CAST(COUNT(DISTINCT {sql_nk("r.ClientName")}) AS BIGINT) AS clients
FROM order_sheets s LEFT JOIN r USING (BatchId) GROUP BY s.BatchId, s.ReceivedAt"""

_ROW_TEXT = " || chr(31) || ".join(
    f"COALESCE('v' || CAST({c} AS VARCHAR), 'n')" for c in ["SheetRow"] + STAGING_COLUMNS)

# Sheets whose rows repeat, as a multiset, those of an earlier sheet.
RESENT_SHEETS_SQL = f"""
WITH content AS (SELECT BatchId, string_agg({_ROW_TEXT}, chr(30) ORDER BY {_ROW_TEXT}) AS c
                 FROM order_rows GROUP BY BatchId),
s AS (SELECT s.*, c.c FROM order_sheets s JOIN content c USING (BatchId)),
pairs AS (SELECT a.BatchId, b.BatchId AS original_batch_id,
                 a.SourceFile = b.SourceFile AS same_file,
                 CAST(floor((epoch_us(a.ReceivedAt) - epoch_us(b.ReceivedAt))
                            / 3600000000) AS BIGINT) AS hours_later,
                 row_number() OVER (PARTITION BY a.BatchId ORDER BY b.ReceivedAt, b.BatchId) AS k
          FROM s a JOIN s b ON a.c = b.c
           AND (b.ReceivedAt < a.ReceivedAt
                OR (b.ReceivedAt = a.ReceivedAt AND b.BatchId < a.BatchId)))
SELECT CAST(BatchId AS BIGINT) AS BatchId, CAST(original_batch_id AS BIGINT) AS original_batch_id,
       same_file, hours_later
FROM pairs WHERE k = 1"""

# Distinct staged rows paid more than 30 days before their sheet arrived.
LATE_ROWS_SQL = f"""
WITH r AS (SELECT DISTINCT r.BatchId, r.SheetRow, r.OrderNumber,
                  {sql_parse_date("r.PaymentDate")} AS payment_date,
                  {sql_utc_date("s.ReceivedAt")} AS received_date
           FROM order_rows r JOIN order_sheets s USING (BatchId))
SELECT CAST(BatchId AS BIGINT) AS BatchId, CAST(SheetRow AS BIGINT) AS SheetRow, OrderNumber,
       payment_date, received_date, CAST(received_date - payment_date AS INTEGER) AS days_late
FROM r WHERE payment_date IS NOT NULL AND received_date - payment_date > 30"""

# Orders sent more than once with different amounts.
RESENT_ORDER_CONFLICTS_SQL = """
WITH occ AS (SELECT OrderNumber, TotalPrice, ProductQuantity, Currency, BatchId, FALSE AS p
             FROM order_rows WHERE OrderNumber IS NOT NULL
             UNION ALL
             SELECT OrderNumber, TotalPrice, ProductQuantity, Currency, NULL, TRUE FROM prior_fact)
SELECT OrderNumber,
       CAST(COUNT(DISTINCT struct_pack(t := TotalPrice, q := ProductQuantity, c := Currency))
            AS BIGINT) AS versions,
       CAST(COUNT(DISTINCT BatchId) AS BIGINT) AS sheets, bool_or(p) AS in_prior
FROM occ GROUP BY OrderNumber
HAVING COUNT(DISTINCT struct_pack(t := TotalPrice, q := ProductQuantity, c := Currency)) >= 2"""

_OTHER_COLUMNS = [c for c in STAGING_COLUMNS if c not in ("UnitPrice", "OrderNumber")]

# Products whose rows disagree on the type, and the type a load would keep.
PRODUCT_TYPE_CONFLICTS_SQL = f"""
WITH r AS (SELECT *, {sql_nk("ProductName")} AS product_key FROM order_rows
           WHERE ProductName IS NOT NULL),
t AS (SELECT product_key, list_sort(list_distinct(list({sql_nk("ProductType")}))) AS types
      FROM r WHERE ProductType IS NOT NULL GROUP BY product_key
      HAVING COUNT(DISTINCT {sql_nk("ProductType")}) >= 2),
c AS (SELECT product_key, ProductType AS chosen_type,
             row_number() OVER (PARTITION BY product_key ORDER BY UnitPrice DESC,
                                OrderNumber, {", ".join(_OTHER_COLUMNS)}) AS k
      FROM r WHERE UnitPrice IS NOT NULL AND ProductType IS NOT NULL)
SELECT t.product_key, t.types, c.chosen_type
FROM t LEFT JOIN c ON c.product_key = t.product_key AND c.k = 1"""

# Sheets holding an internal rename or move, with the numbers of such pairs.
REPLAY_UNSAFE_SHEETS_SQL = f"""
WITH ids AS (SELECT DISTINCT BatchId, {sql_nk("DeliveryAddress")} AS ka,
                    {sql_nk("DeliveryPostcode")} AS kp, {sql_nk("ClientName")} AS kn
             FROM order_rows WHERE DeliveryAddress IS NOT NULL AND DeliveryPostcode IS NOT NULL
               AND ClientName IS NOT NULL),
pairs AS (SELECT a.BatchId,
                 COUNT(*) FILTER (WHERE a.ka = b.ka AND a.kp = b.kp AND a.kn < b.kn) AS renames,
                 COUNT(*) FILTER (WHERE a.kn = b.kn AND a.ka < b.ka AND a.kp <> b.kp) AS moves
          FROM ids a JOIN ids b ON a.BatchId = b.BatchId
           AND (a.kn = b.kn OR (a.ka = b.ka AND a.kp = b.kp))
          GROUP BY a.BatchId)
SELECT CAST(BatchId AS BIGINT) AS BatchId, CAST(renames AS BIGINT) AS renames,
       CAST(moves AS BIGINT) AS moves
FROM pairs WHERE renames > 0 OR moves > 0"""

# Sheets whose newest payment date lags the progress of earlier sheets by over a week.
OUT_OF_ORDER_SHEETS_SQL = f"""
WITH c AS (SELECT s.BatchId, s.ReceivedAt, max({sql_parse_date("r.PaymentDate")}) AS content_date
           FROM order_sheets s JOIN order_rows r USING (BatchId)
           GROUP BY s.BatchId, s.ReceivedAt HAVING content_date IS NOT NULL),
w AS (SELECT *, max(content_date) OVER (ORDER BY ReceivedAt, BatchId
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_date FROM c)
SELECT CAST(BatchId AS BIGINT) AS BatchId, content_date, watermark_date,
       CAST(watermark_date - content_date AS INTEGER) AS lag_days
FROM w WHERE watermark_date - content_date > 7"""

# Accepted rows priced more than half away from their product's lower median price.
PRICE_OUTLIERS_SQL = f"""
WITH {GATE_SQL.strip()},
r AS (SELECT *, {sql_nk("ProductName")} AS product_key FROM order_rows
      WHERE BatchId IN (SELECT BatchId FROM gate WHERE passed)
        AND ProductName IS NOT NULL AND UnitPrice IS NOT NULL),
o AS (SELECT product_key, UnitPrice,
             row_number() OVER (PARTITION BY product_key ORDER BY UnitPrice) AS k,
             COUNT(*) OVER (PARTITION BY product_key) AS n FROM r),
m AS (SELECT product_key, UnitPrice AS median_price FROM o WHERE k = (n + 1) // 2)
SELECT DISTINCT CAST(BatchId AS BIGINT) AS BatchId, CAST(SheetRow AS BIGINT) AS SheetRow,
       OrderNumber, product_key, UnitPrice, median_price,
       CAST(CAST(UnitPrice - median_price AS DOUBLE) / CAST(median_price AS DOUBLE) AS DOUBLE)
         AS deviation
FROM r JOIN m USING (product_key)
WHERE median_price > 0 AND abs(UnitPrice - median_price) > median_price / 2"""

# Eight invariant checks over the stored dimensions.
DIMENSION_INTEGRITY_AUDIT_SQL = f"""
WITH c AS (
  SELECT 'delivery_identity_unique' AS check_name,
         (SELECT COUNT(*) - COUNT(DISTINCT ({sql_nk("DeliveryAddress")},
                 {sql_nk("DeliveryPostcode")},
                 {sql_nk("ClientName")})) FROM prior_delivery) AS violations
  UNION ALL SELECT 'delivery_current_with_valid_to',
         (SELECT COUNT(*) FROM prior_delivery WHERE MostRecent = 1 AND ValidTo IS NOT NULL)
  UNION ALL SELECT 'delivery_expired_without_valid_to',
         (SELECT COUNT(*) FROM prior_delivery WHERE MostRecent = 0 AND ValidTo IS NULL)
  UNION ALL SELECT 'delivery_flag_invalid',
         (SELECT COUNT(*) FROM prior_delivery WHERE MostRecent IS NULL OR MostRecent NOT IN (0, 1))
  UNION ALL SELECT 'product_name_unique',
         (SELECT COUNT(*) - COUNT(DISTINCT {sql_nk("ProductName")}) FROM prior_product)
  UNION ALL SELECT 'payment_code_unique',
         (SELECT COUNT(*) - COUNT(DISTINCT PaymentBillingCode) FROM prior_payment)
  UNION ALL SELECT 'payment_code_unique_normalised',
         (SELECT COUNT(*) - COUNT(DISTINCT {sql_nk("PaymentBillingCode")}) FROM prior_payment)
  UNION ALL SELECT 'ids_consecutive',
         (SELECT (SELECT COALESCE(max(DeliveryId), 0) - COUNT(DISTINCT DeliveryId)
                  FILTER (WHERE DeliveryId >= 1) FROM prior_delivery)
               + (SELECT COALESCE(max(ProductId), 0) - COUNT(DISTINCT ProductId)
                  FILTER (WHERE ProductId >= 1) FROM prior_product)
               + (SELECT COALESCE(max(PaymentId), 0) - COUNT(DISTINCT PaymentId)
                  FILTER (WHERE PaymentId >= 1) FROM prior_payment)))
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM c"""

# Fact rows whose surrogate keys point at no dimension row.
FOREIGN_KEY_AUDIT_SQL = """
SELECT 'DeliveryId' AS key_column, 'prior_delivery' AS dimension,
       CAST(COUNT(*) AS BIGINT) AS orphans, COUNT(*) = 0 AS passed
FROM prior_fact f WHERE f.DeliveryId IS NULL
   OR f.DeliveryId NOT IN (SELECT DeliveryId FROM prior_delivery WHERE DeliveryId IS NOT NULL)
UNION ALL
SELECT 'ProductId', 'prior_product', CAST(COUNT(*) AS BIGINT), COUNT(*) = 0
FROM prior_fact f WHERE f.ProductId IS NULL
   OR f.ProductId NOT IN (SELECT ProductId FROM prior_product WHERE ProductId IS NOT NULL)
UNION ALL
SELECT 'PaymentId', 'prior_payment', CAST(COUNT(*) AS BIGINT), COUNT(*) = 0
FROM prior_fact f WHERE f.PaymentId IS NULL
   OR f.PaymentId NOT IN (SELECT PaymentId FROM prior_payment WHERE PaymentId IS NOT NULL)"""
