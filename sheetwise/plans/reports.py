"""Reports over the star: revenue cuts, rankings, snapshots and ad-hoc SQL.

All money sums stay decimal; joins are equi-joins on surrogate keys, left to adaptive
execution to broadcast a dimension when its measured size is small and to split skewed
keys otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.functions.dates import month_start
from sheetwise.functions.keys import nk
from sheetwise.functions.windows import running_totals
from sheetwise.plans.common import CHOSEN_SHEET_SQL, sql_nk
from sheetwise.plans.loading import _B_FACTS, replay, run_ingest
from sheetwise.session import scratch_path
from sheetwise.sources.tables import DELIVERY_COLUMNS, Tables
from sheetwise.sources.warehouse import Warehouse

STAR_VIEWS = {"fact_orders": "prior_fact", "dim_delivery_details": "prior_delivery",
              "dim_product_details": "prior_product", "dim_payment_details": "prior_payment"}


def revenue_per_delivery_row(delivery: DataFrame, fact: DataFrame) -> DataFrame:
    """Every delivery row with the summed TotalPrice of its facts (null when none).

    Facts are aggregated to one row per DeliveryId before the join, so the join
    sees one row per key on both sides.
    """
    totals = fact.groupBy("DeliveryId").agg(
        F.sum("TotalPrice").cast("decimal(28,2)").alias("TotalPrice"))
    return (delivery.select(*DELIVERY_COLUMNS).join(totals, "DeliveryId", "left")
            .orderBy("DeliveryId"))


def revenue_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total order value per delivery row of the stored star, expired rows included."""
    t = Tables(spark, data_dir)
    return revenue_per_delivery_row(t.prior_delivery, t.prior_fact)


def revenue_by_delivery_after_run(spark: SparkSession, data_dir: str,
                                  batch_id: int | None = None) -> DataFrame:
    """Load one sheet into the star, then report order value per delivery row."""
    root = scratch_path(spark, "star")
    fact = run_ingest(spark, data_dir, batch_id, root)
    star = Warehouse(spark, root).read()
    return revenue_per_delivery_row(star["dim_delivery_details"], fact)


def revenue_by_delivery_after_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every sheet, then report order value per delivery row of the final star."""
    t = Tables(spark, data_dir)
    _, star = replay(t)
    fact = t.prior_fact.select("DeliveryId", "TotalPrice").unionByName(
        star.new_facts.select("DeliveryId", "TotalPrice"))
    return revenue_per_delivery_row(star.delivery, fact)


def register_star(spark: SparkSession, data_dir: str) -> None:
    """Register the four star tables as temp views under their star names."""
    t = Tables(spark, data_dir)
    for view, table in STAR_VIEWS.items():
        getattr(t, table).createOrReplaceTempView(view)


DEFAULT_STAR_SQL = """
SELECT d.DeliveryCountry, p.ProductType, f.Currency,
       COUNT(*) AS orders, SUM(f.TotalPrice) AS revenue
FROM fact_orders f
JOIN dim_delivery_details d ON f.DeliveryId = d.DeliveryId
JOIN dim_product_details p ON f.ProductId = p.ProductId
GROUP BY d.DeliveryCountry, p.ProductType, f.Currency
"""


def star_sql(spark: SparkSession, data_dir: str, sql: str = DEFAULT_STAR_SQL) -> DataFrame:
    """Run analyst SQL over fact_orders and the three dimension views."""
    register_star(spark, data_dir)
    return spark.sql(sql)


def revenue_by_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue per product type and currency."""
    t = Tables(spark, data_dir)
    per_product = t.prior_fact.groupBy("ProductId", "Currency").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("ProductQuantity").alias("units"),
        F.sum("TotalPrice").alias("revenue"))
    return (per_product.join(t.prior_product.select("ProductId", "ProductType"), "ProductId")
            .groupBy("ProductType", "Currency")
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").cast("decimal(28,2)").alias("revenue")))


def _fact_with_payment(t: Tables) -> DataFrame:
    return t.prior_fact.join(
        t.prior_payment.select("PaymentId", "PaymentType", "PaymentDate"), "PaymentId")


def monthly_revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders, revenue and active delivery rows per currency, by payment date."""
    t = Tables(spark, data_dir)
    return (_fact_with_payment(t).withColumn("month", month_start("PaymentDate"))
            .groupBy("month", "Currency")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("TotalPrice").cast("decimal(28,2)").alias("revenue"),
                 F.count_distinct("DeliveryId").alias("clients")))


def revenue_rollup_country_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by country and city, with country subtotals and a grand total."""
    t = Tables(spark, data_dir)
    per_row = t.prior_fact.groupBy("DeliveryId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("TotalPrice").alias("v"))
    joined = per_row.join(t.prior_delivery.select("DeliveryId", "DeliveryCountry",
                                                  "DeliveryCity"), "DeliveryId")
    level = F.grouping("DeliveryCountry") + F.grouping("DeliveryCity")
    return (joined.rollup("DeliveryCountry", "DeliveryCity")
            .agg(F.sum("n").cast("bigint").alias("orders"),
                 F.sum("v").cast("decimal(28,2)").alias("revenue"),
                 level.alias("g"))
            .select(F.col("g").cast("int").alias("level"), "DeliveryCountry", "DeliveryCity",
                    "orders", "revenue"))


def top_products_per_type(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The best-selling products by revenue within each product type."""
    t = Tables(spark, data_dir)
    revenue = t.prior_fact.groupBy("ProductId").agg(
        F.sum("TotalPrice").cast("decimal(28,2)").alias("revenue"))
    ranked = (revenue.join(t.prior_product.select("ProductId", "ProductName", "ProductType"),
                           "ProductId")
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("ProductType").orderBy(F.desc("revenue"), "ProductId"))))
    return (ranked.filter(F.col("rank") <= top)
            .select("ProductType", F.col("rank").cast("int"), "ProductId", "ProductName",
                    "revenue"))


def delivery_as_of(spark: SparkSession, data_dir: str, on: str = "2023-06-30") -> DataFrame:
    """The delivery rows valid on a date: ValidFrom at most it, ValidTo after it."""
    d = Tables(spark, data_dir).prior_delivery
    day = F.to_date(F.lit(on))
    return d.filter((F.col("ValidFrom").isNull() | (F.col("ValidFrom") <= day))
                    & (F.col("ValidTo").isNull() | (F.col("ValidTo") > day)))


def orders_on_expired_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expired delivery rows that carry orders, and the client's current rows now."""
    t = Tables(spark, data_dir)
    d = t.prior_delivery.withColumn("ck", nk("ClientName"))
    per_row = t.prior_fact.groupBy("DeliveryId").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("TotalPrice").cast("decimal(28,2)").alias("revenue"))
    current = (d.filter(F.col("MostRecent") == 1).groupBy("ck")
               .agg(F.array_sort(F.collect_list("DeliveryId")).alias("current_ids")))
    return (d.filter(F.col("MostRecent") == 0).join(per_row, "DeliveryId")
            .join(current, "ck", "left")
            .select("DeliveryId", "ClientName", "orders", "revenue",
                    F.coalesce("current_ids", F.array().cast("array<bigint>"))
                    .alias("current_ids")))


def payment_code_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing codes stored several times in different case or spacing."""
    t = Tables(spark, data_dir)
    groups = (t.prior_payment.withColumn("code_key", nk("PaymentBillingCode"))
              .groupBy("code_key")
              .agg(F.array_sort(F.collect_list("PaymentId")).alias("payment_ids"),
                   F.array_sort(F.collect_list("PaymentBillingCode")).alias("codes"),
                   F.min("PaymentId").alias("lookup_id"))
              .filter(F.size("payment_ids") >= 2))
    members = groups.select("code_key", F.explode("payment_ids").alias("PaymentId"))
    fact_rows = (t.prior_fact.groupBy("PaymentId").agg(F.count(F.lit(1)).alias("n"))
                 .join(members, "PaymentId").groupBy("code_key")
                 .agg(F.sum("n").alias("fact_rows")))
    return (groups.join(fact_rows, "code_key", "left")
            .select("code_key", "payment_ids", "codes", "lookup_id",
                    F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows")))


def wide_orders(star: dict[str, DataFrame]) -> DataFrame:
    """One wide row per order of a star with its delivery, product and payment attributes.

    Orders that lack a row in one of the dimensions are left out. The widest dimension comes
    last, so that its columns don't move on with every order to the other lookups.
    """
    d = star["dim_delivery_details"].drop("DeliveryContactNumber", "ValidFrom")
    joined = (star["fact_orders"].join(star["dim_payment_details"], "PaymentId")
              .join(star["dim_product_details"], "ProductId").join(d, "DeliveryId"))
    return joined.select(
        "OrderNumber", "DeliveryId", "ProductId", "PaymentId", "TotalPrice", "Currency",
        "ProductQuantity", "ClientName", "DeliveryAddress", "DeliveryPostcode", "DeliveryCity",
        "DeliveryCountry", "ValidTo", "MostRecent", "ProductName", "ProductType", "UnitPrice",
        "PaymentBillingCode", "PaymentType", "PaymentDate")


def denormalized_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per stored order with its delivery, product and payment attributes."""
    t = Tables(spark, data_dir)
    return wide_orders({view: getattr(t, table) for view, table in STAR_VIEWS.items()}).drop("ValidTo")


def client_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running order value per delivery row in payment-date order.

    One client can hold a large share of all orders, so the running sums are computed
    per partition slice and stitched by offsets (see :func:`running_totals`).
    """
    t = Tables(spark, data_dir)
    order = [F.col("PaymentDate").asc_nulls_first(), F.col("OrderNumber").asc()]
    rows = _fact_with_payment(t).select("OrderNumber", "DeliveryId", "PaymentDate", "TotalPrice")
    return (running_totals(rows, "DeliveryId", order, "TotalPrice", "order_seq", "running")
            .select("OrderNumber", "DeliveryId", "PaymentDate", "order_seq",
                    F.col("running").cast("decimal(28,2)").alias("running_revenue")))


def first_last_order_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last payment date and order count per delivery row."""
    t = Tables(spark, data_dir)
    return _fact_with_payment(t).groupBy("DeliveryId").agg(
        F.count(F.lit(1)).alias("orders"), F.min("PaymentDate").alias("first_payment_date"),
        F.max("PaymentDate").alias("last_payment_date"),
        F.count_distinct("PaymentId").alias("distinct_payments"))


def revenue_cube_payment_type_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue over every combination of payment type and currency, with totals."""
    t = Tables(spark, data_dir)
    base = _fact_with_payment(t).withColumn("payment_type", nk("PaymentType"))
    return (base.cube("payment_type", "Currency")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("TotalPrice").cast("decimal(28,2)").alias("revenue"),
                 F.grouping_id().alias("g"))
            .select(F.col("g").cast("int").alias("grouping"), "payment_type", "Currency",
                    "orders", "revenue"))


def order_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines grouped back into orders by the order-number stem."""
    f = Tables(spark, data_dir).prior_fact
    base = F.when(F.instr("OrderNumber", "-") > 0,
                  F.regexp_extract("OrderNumber", r"^(.*)-[^-]*$", 1)).otherwise(
        F.col("OrderNumber"))
    return (f.withColumn("order_base", base).groupBy("order_base")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("ProductQuantity").cast("bigint").alias("units"),
                 F.sum("TotalPrice").cast("decimal(28,2)").alias("revenue"),
                 F.array_sort(F.collect_set("Currency")).alias("currencies")))


def top_clients_by_revenue(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The clients with the highest order value over all their delivery rows."""
    t = Tables(spark, data_dir)
    d = t.prior_delivery.withColumn("client_key", nk("ClientName"))
    per_row = t.prior_fact.groupBy("DeliveryId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("TotalPrice").alias("v"))
    clients = (d.join(per_row, "DeliveryId", "left").groupBy("client_key")
               .agg(F.sum("v").cast("decimal(28,2)").alias("revenue"),
                    F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orders"),
                    F.count(F.lit(1)).alias("delivery_rows"))
               .filter(F.col("revenue").isNotNull()))
    top_rows = clients.orderBy(F.desc("revenue"), "client_key").limit(top)
    w = Window.orderBy(F.desc("revenue"), "client_key")
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "client_key",
                           "revenue", "orders", "delivery_rows")


def current_rows_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients holding several current delivery rows."""
    d = Tables(spark, data_dir).prior_delivery.filter(F.col("MostRecent") == 1)
    return (d.withColumn("client_key", nk("ClientName")).groupBy("client_key")
            .agg(F.count(F.lit(1)).alias("current_rows"),
                 F.array_sort(F.collect_list("DeliveryId")).alias("delivery_ids"),
                 F.array_sort(F.collect_set(nk("DeliveryAddress"))).alias("addresses"))
            .filter(F.col("current_rows") >= 2))


# ---------------------------------------------------------------- SQL of the results (DuckDB)

_DELIVERY_SQL_COLUMNS = """CAST(d.DeliveryId AS BIGINT) AS DeliveryId, d.ClientName,
       d.DeliveryAddress, d.DeliveryPostcode, d.DeliveryCity, d.DeliveryCountry,
       d.DeliveryContactNumber, d.ValidFrom, d.ValidTo,
       CAST(d.MostRecent AS INTEGER) AS MostRecent"""

# Every stored delivery row with the summed value of its orders.
REVENUE_BY_DELIVERY_SQL = f"""
SELECT {_DELIVERY_SQL_COLUMNS},
       (SELECT CAST(SUM(f.TotalPrice) AS DECIMAL(28, 2)) FROM prior_fact f
        WHERE f.DeliveryId = d.DeliveryId) AS TotalPrice
FROM prior_delivery d ORDER BY d.DeliveryId"""

# Orders, units and revenue per product type and currency.
REVENUE_BY_PRODUCT_TYPE_SQL = """
SELECT p.ProductType, f.Currency, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(f.ProductQuantity) AS BIGINT) AS units,
       CAST(SUM(f.TotalPrice) AS DECIMAL(28, 2)) AS revenue
FROM prior_fact f JOIN prior_product p ON f.ProductId = p.ProductId
GROUP BY p.ProductType, f.Currency"""

# Orders, revenue and distinct delivery rows per payment month and currency.
MONTHLY_REVENUE_BY_CURRENCY_SQL = """
SELECT CAST(date_trunc('month', y.PaymentDate) AS DATE) AS month, f.Currency,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(f.TotalPrice) AS DECIMAL(28, 2)) AS revenue,
       CAST(COUNT(DISTINCT f.DeliveryId) AS BIGINT) AS clients
FROM prior_fact f JOIN prior_payment y ON f.PaymentId = y.PaymentId
GROUP BY 1, f.Currency"""

# Revenue by country and city with country subtotals and a grand total.
REVENUE_ROLLUP_COUNTRY_CITY_SQL = """
SELECT CAST(GROUPING(d.DeliveryCountry) + GROUPING(d.DeliveryCity) AS INTEGER) AS level,
       d.DeliveryCountry, d.DeliveryCity, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(f.TotalPrice) AS DECIMAL(28, 2)) AS revenue
FROM prior_fact f JOIN prior_delivery d ON f.DeliveryId = d.DeliveryId
GROUP BY ROLLUP (d.DeliveryCountry, d.DeliveryCity)"""

# The five products with the highest revenue within each product type.
TOP_PRODUCTS_PER_TYPE_SQL = """
WITH r AS (SELECT p.ProductType, p.ProductId, p.ProductName, SUM(f.TotalPrice) AS revenue
           FROM prior_fact f JOIN prior_product p ON f.ProductId = p.ProductId
           GROUP BY p.ProductType, p.ProductId, p.ProductName),
k AS (SELECT *, row_number() OVER (PARTITION BY ProductType ORDER BY revenue DESC, ProductId)
                AS rank FROM r)
SELECT ProductType, CAST(rank AS INTEGER) AS rank, CAST(ProductId AS BIGINT) AS ProductId,
       ProductName, CAST(revenue AS DECIMAL(28, 2)) AS revenue
FROM k WHERE rank <= 5"""

# Delivery rows valid on 2023-06-30.
DELIVERY_AS_OF_SQL = f"""
SELECT {_DELIVERY_SQL_COLUMNS} FROM prior_delivery d
WHERE (d.ValidFrom IS NULL OR d.ValidFrom <= DATE '2023-06-30')
  AND (d.ValidTo IS NULL OR d.ValidTo > DATE '2023-06-30')"""

# Expired delivery rows holding orders, with the client's current rows.
ORDERS_ON_EXPIRED_ROWS_SQL = f"""
WITH per_row AS (SELECT DeliveryId, COUNT(*) AS orders, SUM(TotalPrice) AS revenue
                 FROM prior_fact GROUP BY DeliveryId),
cur AS (SELECT {sql_nk("ClientName")} AS ck, list_sort(list(CAST(DeliveryId AS BIGINT))) AS ids
        FROM prior_delivery WHERE MostRecent = 1 GROUP BY ck)
SELECT CAST(d.DeliveryId AS BIGINT) AS DeliveryId, d.ClientName,
       CAST(p.orders AS BIGINT) AS orders, CAST(p.revenue AS DECIMAL(28, 2)) AS revenue,
       COALESCE(c.ids, []::BIGINT[]) AS current_ids
FROM prior_delivery d JOIN per_row p ON p.DeliveryId = d.DeliveryId
LEFT JOIN cur c ON c.ck = {sql_nk("d.ClientName")}
WHERE d.MostRecent = 0"""

# Billing codes stored more than once under one normalised key.
PAYMENT_CODE_CASE_COLLISIONS_SQL = f"""
WITH g AS (SELECT {sql_nk("PaymentBillingCode")} AS code_key,
                  list_sort(list(CAST(PaymentId AS BIGINT))) AS payment_ids,
                  list_sort(list(PaymentBillingCode)) AS codes,
                  CAST(min(PaymentId) AS BIGINT) AS lookup_id
           FROM prior_payment GROUP BY code_key HAVING COUNT(*) >= 2)
SELECT code_key, payment_ids, codes, lookup_id,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM prior_fact f
        WHERE list_contains(g.payment_ids, CAST(f.PaymentId AS BIGINT))) AS fact_rows
FROM g"""

# One wide row per order with its delivery, product and payment attributes.
DENORMALIZED_ORDERS_SQL = """
SELECT f.OrderNumber, CAST(f.DeliveryId AS BIGINT) AS DeliveryId,
       CAST(f.ProductId AS BIGINT) AS ProductId, CAST(f.PaymentId AS BIGINT) AS PaymentId,
       f.TotalPrice, f.Currency, CAST(f.ProductQuantity AS BIGINT) AS ProductQuantity,
       d.ClientName, d.DeliveryAddress, d.DeliveryPostcode, d.DeliveryCity, d.DeliveryCountry,
       CAST(d.MostRecent AS INTEGER) AS MostRecent, p.ProductName, p.ProductType, p.UnitPrice,
       y.PaymentBillingCode, y.PaymentType, y.PaymentDate
FROM prior_fact f JOIN prior_delivery d ON f.DeliveryId = d.DeliveryId
JOIN prior_product p ON f.ProductId = p.ProductId
JOIN prior_payment y ON f.PaymentId = y.PaymentId"""

# Running order value per delivery row in payment-date order.
CLIENT_RUNNING_REVENUE_SQL = """
SELECT f.OrderNumber, CAST(f.DeliveryId AS BIGINT) AS DeliveryId, y.PaymentDate,
       CAST(row_number() OVER w AS BIGINT) AS order_seq,
       CAST(SUM(f.TotalPrice) OVER w AS DECIMAL(28, 2)) AS running_revenue
FROM prior_fact f JOIN prior_payment y ON f.PaymentId = y.PaymentId
WINDOW w AS (PARTITION BY f.DeliveryId ORDER BY y.PaymentDate NULLS FIRST, f.OrderNumber
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

# First and last payment date and order count per delivery row.
FIRST_LAST_ORDER_PER_DELIVERY_SQL = """
SELECT CAST(f.DeliveryId AS BIGINT) AS DeliveryId, CAST(COUNT(*) AS BIGINT) AS orders,
       min(y.PaymentDate) AS first_payment_date, max(y.PaymentDate) AS last_payment_date,
       CAST(COUNT(DISTINCT f.PaymentId) AS BIGINT) AS distinct_payments
FROM prior_fact f JOIN prior_payment y ON f.PaymentId = y.PaymentId
GROUP BY f.DeliveryId"""

# Revenue over every combination of normalised payment type and currency.
REVENUE_CUBE_PAYMENT_TYPE_CURRENCY_SQL = f"""
SELECT CAST(GROUPING({sql_nk("y.PaymentType")}, f.Currency) AS INTEGER) AS grouping,
       {sql_nk("y.PaymentType")} AS payment_type, f.Currency,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(f.TotalPrice) AS DECIMAL(28, 2)) AS revenue
FROM prior_fact f JOIN prior_payment y ON f.PaymentId = y.PaymentId
GROUP BY CUBE ({sql_nk("y.PaymentType")}, f.Currency)"""

# Order lines grouped back into orders by the order-number stem.
ORDER_LINE_COUNTS_SQL = """
SELECT CASE WHEN strpos(OrderNumber, '-') > 0
            THEN regexp_extract(OrderNumber, '^(.*)-[^-]*$', 1) ELSE OrderNumber END AS order_base,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(ProductQuantity) AS BIGINT) AS units,
       CAST(SUM(TotalPrice) AS DECIMAL(28, 2)) AS revenue,
       list_sort(list_distinct(list(Currency))) AS currencies
FROM prior_fact GROUP BY order_base"""

# The ten clients with the highest order value over all their delivery rows.
TOP_CLIENTS_BY_REVENUE_SQL = f"""
WITH c AS (SELECT {sql_nk("d.ClientName")} AS client_key, SUM(f.TotalPrice) AS revenue,
                  COUNT(f.OrderNumber) AS orders, COUNT(DISTINCT d.DeliveryId) AS delivery_rows
           FROM prior_delivery d LEFT JOIN prior_fact f ON f.DeliveryId = d.DeliveryId
           GROUP BY client_key HAVING SUM(f.TotalPrice) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, client_key) AS INTEGER) AS rank,
       client_key, CAST(revenue AS DECIMAL(28, 2)) AS revenue, CAST(orders AS BIGINT) AS orders,
       CAST(delivery_rows AS BIGINT) AS delivery_rows
FROM c ORDER BY revenue DESC, client_key LIMIT 10"""

# Clients holding several current delivery rows.
CURRENT_ROWS_PER_CLIENT_SQL = f"""
SELECT {sql_nk("ClientName")} AS client_key, CAST(COUNT(*) AS BIGINT) AS current_rows,
       list_sort(list(CAST(DeliveryId AS BIGINT))) AS delivery_ids,
       list_sort(list_distinct(list({sql_nk("DeliveryAddress")}))) AS addresses
FROM prior_delivery WHERE MostRecent = 1 GROUP BY client_key HAVING COUNT(*) >= 2"""


# Order value per delivery row after one incremental run of sheet b (the stored star
# when b fails the gate).
REVENUE_BY_DELIVERY_AFTER_RUN_SQL = f"""
WITH {CHOSEN_SHEET_SQL.strip()}, {_B_FACTS.strip()},
fact_after AS (SELECT DeliveryId, TotalPrice FROM new_facts WHERE (SELECT passed FROM chosen)
               UNION ALL SELECT DeliveryId, TotalPrice FROM prior_fact),
dim_after AS (SELECT * EXCLUDE (ka, kp, kn) FROM delivery_after WHERE (SELECT passed FROM chosen)
              UNION ALL SELECT * FROM prior_delivery WHERE NOT COALESCE((SELECT passed FROM chosen), false))
SELECT {_DELIVERY_SQL_COLUMNS},
       (SELECT CAST(SUM(f.TotalPrice) AS DECIMAL(28, 2)) FROM fact_after f
        WHERE f.DeliveryId = d.DeliveryId) AS TotalPrice
FROM dim_after d"""
