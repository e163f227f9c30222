"""Loading accepted sheets into the star: SCD type 2, 1 and 0 dimensions and the fact.

The loads are written set-wise, so one sheet and a whole backfill of many sheets are
the same plan. Every staged row carries its sheet's arrival order ``_ord`` (a struct
of ReceivedAt and BatchId) and load date ``_as_of`` (the UTC day of ReceivedAt).
Applying sheets one after another is then equivalent to:

* delivery (type 2): an identity (address, postcode, client name keys) is inserted
  by the first sheet holding it unless already stored; a current row expires at the
  first later sheet holding a rename of it (same address and postcode, other name)
  or a move (same name, other address and other postcode). Rows inserted by a sheet
  are never expired by that same sheet, and expired rows never reopen.
* product (type 1): a product is inserted by the first sheet pricing it; its price is
  the highest price of the last sheet that priced it.
* payment (type 0): a raw billing code is inserted by its first group, in the order
  (sheet, code key, type key, date), unless already stored; nothing is ever updated.
* fact: an order is appended by the first sheet holding it, unless already stored.

Every dimension row also keeps the order of the sheet that inserted it (``_ins``) and,
for deliveries, of the one that expired it (``_exp``), so the star after any number
of sheets can be read back from the final tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.functions.dates import parse_payment_date, utc_date
from sheetwise.functions.ids import assign_consecutive_ids, max_id
from sheetwise.functions.keys import nk, nulls_last_key
from sheetwise.llm.tables import sized
from sheetwise.session import write_and_read
from sheetwise.sources.tables import DELIVERY_COLUMNS, FACT_COLUMNS, PAYMENT_COLUMNS, PRODUCT_COLUMNS

DELIVERY_ATTRS = ["ClientName", "DeliveryAddress", "DeliveryPostcode", "DeliveryCity",
                  "DeliveryCountry", "DeliveryContactNumber"]
IDENTITY = ["ka", "kp", "kn"]
FEW_ROWS = 200_000  # a batch of so many rows has keys that fit any executor
MANY_HASHES = 4_000_000  # single numbers, of which an executor can hold more than whole rows


def sheet_order(received_at: str | Column = "ReceivedAt",
                batch_id: str | Column = "BatchId") -> Column:
    """Arrival order of a sheet: ReceivedAt, then BatchId."""
    r = F.col(received_at) if isinstance(received_at, str) else received_at
    b = F.col(batch_id) if isinstance(batch_id, str) else batch_id
    return F.struct(r.alias("at"), b.alias("batch"))


def stage_rows(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Attach each row's sheet arrival order and load date.

    The sheets, two values each, are sent to where the rows are read.
    """
    info = F.broadcast(sheets.select("BatchId", "ReceivedAt"))
    return (rows.join(info, "BatchId")
            .withColumn("_ord", sheet_order())
            .withColumn("_as_of", utc_date("ReceivedAt")))


def identity_key() -> Column:
    """The three keys of an identity in one text, null if one of them is.

    Lengths come first, so that different identities never give the same text.
    """
    return F.concat(F.length("ka"), F.lit(":"), F.length("kp"), F.lit(":"), "ka", "kp", "kn")


def identity_digest() -> Column:
    """:func:`identity_key` in 16 bytes, for lookups by identity in very many rows."""
    return F.unhex(F.md5(identity_key()))


def with_identity(df: DataFrame) -> DataFrame:
    return (df.withColumn("ka", nk("DeliveryAddress"))
              .withColumn("kp", nk("DeliveryPostcode"))
              .withColumn("kn", nk("ClientName")))


def _inserted_before(ins: Column, ord_: Column) -> Column:
    """True when a row inserted at ``ins`` (null: before every sheet) precedes ``ord_``."""
    return ins.isNull() | (ord_ > ins)


# ---------------------------------------------------------------- stored rows a batch can meet

def matching(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``stored`` whose columns named in ``keys`` have one of its values.

    ``keys`` comes from a batch of few rows and is sent to every executor, so stored rows
    are filtered where they are read and only those that match move any further.
    """
    return stored.join(F.broadcast(keys.distinct()), keys.columns, "left_semi")


def met_by(staged: DataFrame, delivery: DataFrame, product: DataFrame, payment: DataFrame,
           fact: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The rows of the stored star that loading ``staged`` can look up or change.

    Deliveries are those with an address or a client name of the batch; products, payments
    and orders those with one of its keys. The loads give the same new and changed rows for
    them as for the whole star, provided that they are told the largest stored ids. A batch
    of more than ``FEW_ROWS`` rows gets the star back whole.
    """
    if staged.limit(FEW_ROWS + 1).count() > FEW_ROWS:
        return delivery, product, payment, fact
    ids = with_identity(staged)
    places = F.broadcast(ids.select("ka", "kp").distinct().withColumn("_place", F.lit(True)))
    names = F.broadcast(ids.select("kn").distinct().withColumn("_name", F.lit(True)))
    met = (with_identity(delivery).join(places, ["ka", "kp"], "left").join(names, "kn", "left")
           .filter(F.col("_place") | F.col("_name")).select(*delivery.columns))
    return (met,
            matching(product.withColumn("_k", nk("ProductName")),
                     staged.select(nk("ProductName").alias("_k"))).drop("_k"),
            matching(payment.withColumn("_k", nk("PaymentBillingCode")),
                     staged.select(nk("PaymentBillingCode").alias("_k"))).drop("_k"),
            matching(fact, staged.select("OrderNumber")))


# ---------------------------------------------------------------- delivery (type 2)

def _identified(staged: DataFrame) -> DataFrame:
    """Staged rows that name a delivery identity, with its keys."""
    return with_identity(staged.dropna(subset=["ClientName", "DeliveryAddress", "DeliveryPostcode"]))


def stored_before(prior: DataFrame, staged: DataFrame) -> DataFrame:
    """Stored delivery rows, marked as older than every staged sheet."""
    return prior.select(*DELIVERY_COLUMNS, F.lit(None).cast(staged.schema["_ord"].dataType).alias("_ins"))


def named_identities(staged: DataFrame) -> DataFrame:
    """Every identity that the staged sheets name, with the sheets that do and the row to store.

    That row, ``f``, is the one with the smallest order number in the first of the sheets. Rows
    are reduced where they are read: an identity moves once per task, however many rows hold it.
    Its keys are those of the row to store and needn't move with it.
    """
    pick = F.struct(F.col("_ord").alias("o"), *nulls_last_key("OrderNumber", "SheetRow", *DELIVERY_ATTRS))
    named = _identified(staged).groupBy(identity_digest().alias("identity")).agg(
        F.min(pick).alias("f"), F.collect_set("_ord").alias("sheets"))
    attrs = {a: F.col(f"f._v{i + 2}") for i, a in enumerate(DELIVERY_ATTRS)}
    return with_identity(named.withColumns(attrs)).select(*IDENTITY, "f", "sheets")


def new_deliveries(prior: DataFrame, named: DataFrame, last_id: int | None = None) -> DataFrame:
    """Rows for the identities of :func:`named_identities` that aren't stored yet, with _ins.

    Ids follow ``last_id``, by default the largest of ``prior``.
    """
    prior_k = with_identity(prior.select(*DELIVERY_COLUMNS))
    new = named.select(*IDENTITY, "f").join(prior_k.select(*IDENTITY), IDENTITY, "left_anti")
    start = max_id(prior, "DeliveryId") if last_id is None else last_id
    numbered = assign_consecutive_ids(
        new, [F.col("f.o.at").asc(), F.col("f.o.batch").asc(), F.col("ka").asc(),
              F.col("kp").asc(), F.col("kn").asc()],
        "DeliveryId", start)
    return numbered.select(
        "DeliveryId",
        *[F.col(f"f._v{i + 2}").alias(a) for i, a in enumerate(DELIVERY_ATTRS)],
        utc_date("f.o.at").alias("ValidFrom"),
        F.lit(None).cast("date").alias("ValidTo"),
        F.lit(1).cast("int").alias("MostRecent"),
        F.col("f.o").alias("_ins"),
    )


def expire_deliveries(rows: DataFrame, named: DataFrame) -> DataFrame:
    """``rows``, with _ins, after the renames and moves in the sheets of :func:`named_identities`.

    Adds _exp and reason. A sheet expires no row that it has inserted itself. Rows are compared
    with identities, not with each sheet's naming of them.
    """
    current = with_identity(rows.filter(F.col("MostRecent") == 1)).select(
        "DeliveryId", "_ins", *IDENTITY)
    other = named.select(*[F.col(k).alias(f"s_{k}") for k in IDENTITY], "sheets")
    hit = F.min(F.array_min(F.filter("sheets", lambda s: _inserted_before(F.col("_ins"), s))))
    renames = (current.join(other, (F.col("ka") == F.col("s_ka")) & (F.col("kp") == F.col("s_kp")))
               .filter(F.col("s_kn") != F.col("kn"))
               .groupBy("DeliveryId").agg(hit.alias("ren")))
    moves = (current.join(other, F.col("kn") == F.col("s_kn"))
             .filter((F.col("s_ka") != F.col("ka")) & (F.col("s_kp") != F.col("kp")))
             .groupBy("DeliveryId").agg(hit.alias("mov")))
    out = rows.join(renames, "DeliveryId", "left").join(moves, "DeliveryId", "left")
    exp = F.least(F.col("ren"), F.col("mov"))
    reason = (F.when(F.col("ren") == F.col("mov"), F.lit("both"))
              .when(F.col("ren").isNotNull()
                    & (F.col("mov").isNull() | (F.col("ren") < F.col("mov"))),
                    F.lit("rename"))
              .when(F.col("mov").isNotNull(), F.lit("move")))
    return out.select(
        "DeliveryId", "ClientName", "DeliveryAddress", "DeliveryPostcode", "DeliveryCity",
        "DeliveryCountry", "DeliveryContactNumber", "ValidFrom",
        F.when(exp.isNotNull(), utc_date(exp["at"])).otherwise(F.col("ValidTo")).alias("ValidTo"),
        F.when(exp.isNotNull(), F.lit(0)).otherwise(F.col("MostRecent")).cast("int")
        .alias("MostRecent"),
        "_ins", exp.alias("_exp"), reason.alias("reason"),
    )


def load_delivery(prior: DataFrame, staged: DataFrame, last_id: int | None = None) -> DataFrame:
    """The delivery dimension after all staged sheets, with _ins, _exp and reason."""
    named = write_and_read(named_identities(staged), "identities")
    rows = stored_before(prior, staged).unionByName(new_deliveries(prior, named, last_id))
    return expire_deliveries(rows, named)


# ---------------------------------------------------------------- product (type 1)

def _priced(staged: DataFrame) -> DataFrame:
    """Staged rows that give a product's price, with the product key."""
    return (staged.filter(F.col("ProductName").isNotNull() & F.col("UnitPrice").isNotNull())
            .withColumn("kname", nk("ProductName")))


def product_sheet_prices(staged: DataFrame) -> DataFrame:
    """The highest price of each product key in each sheet."""
    return _priced(staged).groupBy("_ord", "_as_of", "kname").agg(F.max("UnitPrice").alias("price"))


def load_product(prior: DataFrame, staged: DataFrame, last_id: int | None = None) -> DataFrame:
    """The product dimension after all staged sheets, with _ins and _upd (last pricing).

    The last sheet's highest price and the first sheet's row that holds its own are found in one
    step per product, so a product moves once per task and not once per sheet.
    """
    pick = F.struct((-F.col("UnitPrice")).alias("neg"),
                    *nulls_last_key("OrderNumber", "ProductName", "ProductType"))
    per_product = _priced(staged).groupBy("kname").agg(
        F.max(F.struct(F.col("_ord").alias("o"), F.col("UnitPrice").alias("price"))).alias("last"),
        F.min(F.struct(F.col("_ord").alias("o"), pick.alias("pick"))).alias("first"),
    )
    prior_k = prior.select(*PRODUCT_COLUMNS).withColumn("kname", nk("ProductName"))
    updated = (prior_k.join(per_product.select("kname", "last"), "kname", "left")
               .select("ProductId", "ProductName", "ProductType",
                       F.coalesce(F.col("last.price"), F.col("UnitPrice")).alias("UnitPrice"),
                       F.lit(None).cast(per_product.schema["last"].dataType["o"].dataType)
                       .alias("_ins"),
                       F.col("last.o").alias("_upd")))
    new = per_product.join(prior_k.select("kname"), "kname", "left_anti")
    start = max_id(prior, "ProductId") if last_id is None else last_id
    numbered = assign_consecutive_ids(
        new, [F.col("first.o.at").asc(), F.col("first.o.batch").asc(), F.col("kname").asc()],
        "ProductId", start)
    inserted = numbered.select(
        "ProductId",
        F.col("first.pick._v1").alias("ProductName"),
        F.col("first.pick._v2").alias("ProductType"),
        F.col("last.price").alias("UnitPrice"),
        F.col("first.o").alias("_ins"),
        F.col("last.o").alias("_upd"),
    )
    return updated.unionByName(inserted)


def price_change_events(current: DataFrame, staged: DataFrame) -> DataFrame:
    """Every change the staged sheets make to product prices, in arrival order.

    A product starts at its stored price (no price when not stored). One row per
    product key and sheet whose highest price differs from the product's previous
    price, or is its first price: product_key, BatchId, valid_from, unit_price and
    previous_price (null for a first price). The window runs per product over the
    sheets pricing it, a handful of rows per sheet, never over order rows.
    """
    given = _priced(staged).select("kname", "_ord", F.col("UnitPrice").alias("price"))
    start = (current.withColumn("kname", nk("ProductName"))
             .groupBy("kname").agg(F.min_by("UnitPrice", "ProductId").alias("price"))
             .select("kname", F.lit(None).cast(given.schema["_ord"].dataType).alias("_ord"), "price"))
    w = Window.partitionBy("kname").orderBy(F.col("_ord").asc_nulls_first())
    # A sheet names most of its products once, so prices move once, by product, and are reduced there.
    seq = (given.unionByName(start).repartition("kname").groupBy("kname", "_ord").agg(F.max("price").alias("price"))
           .withColumn("prev", F.lag("price").over(w)))
    return (seq.filter(F.col("_ord").isNotNull()
                       & (F.col("prev").isNull() | (F.col("price") != F.col("prev"))))
            .select(F.col("kname").alias("product_key"), F.col("_ord.batch").alias("BatchId"),
                    utc_date("_ord.at").alias("valid_from"), F.col("price").alias("unit_price"),
                    F.col("prev").alias("previous_price")))


# ---------------------------------------------------------------- payment (type 0)

def new_payments(prior: DataFrame, staged: DataFrame) -> DataFrame:
    """Billing codes that aren't stored yet: raw_code, and ``g``, the first group that holds it.

    Rows of a sheet form a group by code key, type key and date, and the one with the smallest order
    number gives the group's raw values. Staged rows and stored codes move once, by code key, which
    all further grouping keeps together.
    """
    y = (staged.filter(F.col("PaymentBillingCode").isNotNull())
         .select("_ord", nk("PaymentBillingCode").alias("kc"), parse_payment_date("PaymentDate").alias("pdate"),
                 "OrderNumber", "PaymentBillingCode", "PaymentType"))
    stored = prior.select(nk("PaymentBillingCode").alias("kc"), F.col("PaymentBillingCode").alias("stored_code"))
    pick = F.struct(*nulls_last_key("OrderNumber", "PaymentBillingCode", "PaymentType"))
    groups = (y.unionByName(stored, allowMissingColumns=True).repartition("kc")
              .withColumn("kt", nk("PaymentType"))
              .groupBy("kc", "_ord", "kt", "pdate", "stored_code").agg(F.min(pick).alias("pick"))
              .select("kc", "_ord", "kt", "pdate", "stored_code", F.col("pick._v2").alias("raw_type"),
                      F.coalesce("stored_code", "pick._v1").alias("raw_code")))
    group = F.struct(F.col("_ord").alias("o"), *nulls_last_key("kt", "pdate"), "raw_type")
    return (groups.groupBy("kc", "raw_code").agg(F.min(group).alias("g"), F.count("stored_code").alias("stored"))
            .filter("stored = 0").select("raw_code", "g"))


def load_payment(prior: DataFrame, staged: DataFrame, last_id: int | None = None) -> DataFrame:
    """The payment dimension after all staged sheets, with _ins; stored rows never change."""
    new = new_payments(prior, staged)
    start = max_id(prior, "PaymentId") if last_id is None else last_id
    order = [F.col("g.o.at").asc(), F.col("g.o.batch").asc(), nk("raw_code").asc()] + [
        F.col(f"g.{f}").asc() for f in ("_n0", "_v0", "_n1", "_v1")]
    numbered = assign_consecutive_ids(new, order, "PaymentId", start)
    inserted = numbered.select(
        "PaymentId", F.col("raw_code").alias("PaymentBillingCode"),
        F.col("g.raw_type").alias("PaymentType"), F.col("g._v1").alias("PaymentDate"),
        F.col("g.o").alias("_ins"))
    return (prior.select(*PAYMENT_COLUMNS)
            .withColumn("_ins", F.lit(None).cast(inserted.schema["_ins"].dataType))
            .unionByName(inserted))


# ---------------------------------------------------------------- fact

def met_again(staged: DataFrame, prior_fact: DataFrame) -> DataFrame:
    """Hashes of the order numbers that are stored or staged more than once.

    Orders with another hash have a single row. Those with one of these are compared by their
    number, so it does no harm if two numbers share a hash.
    """
    numbers = staged.select("OrderNumber").unionByName(prior_fact.select("OrderNumber"))
    return sized(write_and_read(
        numbers.groupBy("OrderNumber").count().filter("count > 1")
        .select(F.xxhash64("OrderNumber").alias("order_hash")), "orders-met-again"), MANY_HASHES)


def load_facts(prior_fact: DataFrame, staged: DataFrame, delivery: DataFrame,
               product: DataFrame, payment: DataFrame) -> DataFrame:
    """Orders appended by the staged sheets: first loadable occurrence of each new order.

    Surrogate keys are looked up by normalised natural keys: the delivery row of the
    identity (current or expired), the product of the product key, and the smallest
    payment id of the code key. Orders already stored keep their first values.

    Products and identities are looked up where the rows are read, as long as there are few enough
    to send them there. Only rows of orders that are stored or occur more than once are grouped by
    order, so most rows move once, to their payment.

    Rows without a key are dropped first and the keys then declared never null. Spark would
    otherwise test them for null where rows are read, and work out every key one more time.
    """
    f = (staged.dropna(subset=["OrderNumber", "PaymentBillingCode", "ProductName", *DELIVERY_ATTRS[:3]])
         .withColumn("order_hash", F.xxhash64("OrderNumber")))
    d_lookup = sized(write_and_read(with_identity(delivery).groupBy(identity_digest().alias("identity")).agg(
        F.min("DeliveryId").alias("DeliveryId")), "deliveries-by-identity"))
    p_lookup = sized(write_and_read(product.withColumn("kname", nk("ProductName")).groupBy("kname").agg(
        F.min("ProductId").alias("ProductId"),
        F.when(F.count_if(F.col("_ins").isNull()) > 0, F.lit(None))
        .otherwise(F.min("_ins")).alias("p_from")), "products-by-name"))
    y_lookup = (payment.withColumn("kc", nk("PaymentBillingCode")).groupBy("kc")
                .agg(F.min("PaymentId").alias("PaymentId")))
    values = ["DeliveryId", "ProductId", "kc", "TotalPrice", "Currency", "ProductQuantity"]

    def looked_up(rows: DataFrame) -> DataFrame:
        return (with_identity(rows).withColumn("identity", F.coalesce(identity_digest(), F.lit(b"")))
                .withColumn("kname", F.coalesce(nk("ProductName"), F.lit("")))
                .withColumn("kc", F.coalesce(nk("PaymentBillingCode"), F.lit("")))
                .join(p_lookup, "kname")
                .filter(F.col("p_from").isNull() | (F.col("p_from") <= F.col("_ord")))
                .join(d_lookup, "identity").select("OrderNumber", "BatchId", "_ord", "SheetRow", *values))

    again = met_again(staged, prior_fact)
    once = looked_up(f.join(again, "order_hash", "left_anti"))
    pick = F.struct(F.col("_ord").alias("o"), F.col("SheetRow").alias("row"), *values)
    first = (looked_up(f.join(again, "order_hash", "left_semi")).groupBy("OrderNumber").agg(F.min(pick).alias("x"))
             .join(prior_fact.select("OrderNumber"), "OrderNumber", "left_anti"))
    new = once.drop("SheetRow", "_ord").unionByName(
        first.select("OrderNumber", F.col("x.o.batch").alias("BatchId"), *[f"x.{c}" for c in values]))
    return new.join(y_lookup, "kc").select(*FACT_COLUMNS, "BatchId")


@dataclass
class StarLoad:
    """The star after loading staged sheets, with per-row load bookkeeping columns."""
    delivery: DataFrame
    product: DataFrame
    payment: DataFrame
    new_facts: DataFrame
    price_changes: DataFrame


def load_star(prior_delivery: DataFrame, prior_product: DataFrame, prior_payment: DataFrame,
              prior_fact: DataFrame, staged: DataFrame, only_met: bool = False,
              keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> StarLoad:
    """Apply accepted, staged sheets (any number, in arrival order) to a star.

    With ``only_met`` the dimensions come back without the stored rows that the sheets can't
    touch (see :func:`met_by`), which a small load then never moves. ``keep`` is applied to each
    loaded table, for callers that read them several times and want them cached.
    """
    stored = prior_delivery, prior_product, prior_payment, prior_fact
    last = [max_id(df, df.columns[0]) for df in stored[:3]]
    if only_met:
        stored = met_by(staged, *stored)
    delivery = keep(load_delivery(stored[0], staged, last[0]))
    product = keep(load_product(stored[1], staged, last[1]))
    payment = keep(load_payment(stored[2], staged, last[2]))
    facts = keep(load_facts(stored[3], staged, delivery, product, payment))
    return StarLoad(delivery, product, payment, facts, keep(price_change_events(stored[1], staged)))


# ---------------------------------------------------------------- row versions

def row_versions(star: StarLoad) -> dict[str, DataFrame]:
    """Every row that each sheet of a load adds or changes, whole, as that sheet left it.

    Adds BatchId, the sheet, and change: insert, or update for an expired delivery or a new
    price.
    """
    def added(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.filter(F.col("_ins").isNotNull()).select(
            *columns, F.col("_ins.batch").alias("BatchId"), F.lit("insert").alias("change"))

    fresh = star.delivery.withColumn("ValidTo", F.lit(None).cast("date")).withColumn("MostRecent", F.lit(1))
    expired = star.delivery.filter(F.col("_exp").isNotNull()).select(
        *DELIVERY_COLUMNS, F.col("_exp.batch").alias("BatchId"), F.lit("update").alias("change"))
    priced = star.price_changes.select(F.col("product_key").alias("kname"), "BatchId", "unit_price")
    products = (star.product.withColumn("kname", nk("ProductName")).join(priced, "kname")
                .withColumn("UnitPrice", F.col("unit_price"))
                .withColumn("change", F.when(F.col("_ins.batch") == F.col("BatchId"), "insert").otherwise("update")))
    return {
        "dim_delivery_details": added(fresh, DELIVERY_COLUMNS).unionByName(expired),
        "dim_product_details": products.select(*PRODUCT_COLUMNS, "BatchId", "change"),
        "dim_payment_details": added(star.payment, PAYMENT_COLUMNS),
        "fact_orders": star.new_facts.select(*FACT_COLUMNS, "BatchId", F.lit("insert").alias("change")),
    }
