"""Small input tables written by the tests themselves (all values are made up)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from sheetwise.sources.tables import (DELIVERY_SCHEMA, FACT_SCHEMA, PAYMENT_SCHEMA,
                                      PRODUCT_SCHEMA, RULES_SCHEMA, SHEETS_SCHEMA,
                                      STAGING_COLUMNS, STAGING_SCHEMA)

REQUIRED = ["OrderNumber", "ProductName", "ProductType", "UnitPrice", "ProductQuantity",
            "TotalPrice", "Currency", "ClientName", "DeliveryAddress", "DeliveryPostcode",
            "PaymentType", "PaymentBillingCode", "PaymentDate"]
TEXT_CHECKED = ["ClientName", "OrderNumber", "ProductName", "ProductType", "Currency",
                "DeliveryAddress", "DeliveryCity", "DeliveryPostcode", "DeliveryCountry",
                "PaymentType", "PaymentBillingCode"]


def standard_rules(severity: str = "error") -> list[tuple]:
    """The 27 rules: unique order numbers, 13 required columns, 12 types, the price rule."""
    rules = [(1, "all_values_unique", "OrderNumber", None, severity)]
    rules += [(2 + i, "all_values_nonnull", c, None, severity) for i, c in enumerate(REQUIRED)]
    rules += [(15 + i, "column_is_correct_type", c, "TEXT", severity)
              for i, c in enumerate(TEXT_CHECKED)]
    rules += [(26, "column_is_correct_type", "PaymentDate", "DATE", severity),
              (27, "column_is_multiplied_correctly", "TotalPrice", None, severity)]
    return rules


def order_row(order, client, address, postcode, product, price, qty, code,
              date="2024-01-01", phone="0100", total=None, currency="GBP", ptype="General",
              payment_type="Debit", city="Leeds", country="UK") -> dict:
    price = None if price is None else Decimal(str(price))
    if total is None and price is not None and qty is not None:
        total = price * qty
    return {"OrderNumber": order, "ClientName": client, "ProductName": product,
            "ProductType": ptype, "UnitPrice": price, "ProductQuantity": qty,
            "TotalPrice": None if total is None else Decimal(str(total)),
            "Currency": currency, "DeliveryAddress": address, "DeliveryCity": city,
            "DeliveryPostcode": postcode, "DeliveryCountry": country,
            "DeliveryContactNumber": phone, "PaymentType": payment_type,
            "PaymentBillingCode": code, "PaymentDate": date}


# The hand-written batch: three clients, four products, three billing codes.
BASE = [
    order_row("A-1", "Alder Ltd", "1 Mill Lane", "AA1", "Cello", 900, 2, "B1"),
    order_row("A-2", "Alder Ltd", "1 Mill Lane", "AA1", "Tuba", 400, 1, "B1", phone=None),
    order_row("B-1", "Birch Co", "2 Quay Road", "BB2", "Organ", 3000, 1, "B2"),
    order_row("C-1", "Cedar plc", "3 Rope Walk", "CC3", "Viola", 250, 4, "B3"),
]
# A repeated client, a rename at the same address and a move to a new address.
EXTRA = [
    order_row("B-2", "Birch Co", "2 Quay Road", "BB2", "Organ", 3200, 1, "B4", date="2024-02-01"),
    order_row("B-3", "Birch & Elm", "2 Quay Road", "BB2", "Organ", 3200, 2, "B4",
              date="2024-02-01"),
    order_row("C-2", "Cedar plc", "4 Salt Row", "DD4", "Flute", 150, 2, "B5", date="2024-02-01"),
]


def sheet(batch_id: int, day: str, rows: list[dict], name: str | None = None) -> dict:
    received = dt.datetime.fromisoformat(day + "T09:00:00").replace(tzinfo=dt.timezone.utc)
    return {"BatchId": batch_id, "SourceFile": name or f"orders_{batch_id}.xlsx",
            "Channel": "email", "ReceivedAt": received,
            "rows": [dict(r, BatchId=batch_id, SheetRow=i + 1) for i, r in enumerate(rows)]}


def write_tables(spark: SparkSession, folder: str, sheets: list[dict],
                 prior_delivery=(), prior_product=(), prior_payment=(), prior_fact=(),
                 rules: list[tuple] | None = None) -> str:
    """Write the seven input tables of one data folder and return the folder."""
    os.makedirs(folder, exist_ok=True)

    def put(name, rows, schema):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))

    put("order_sheets", [(s["BatchId"], s["SourceFile"], s["Channel"], s["ReceivedAt"])
                         for s in sheets], SHEETS_SCHEMA)
    rows = [tuple([r["BatchId"], r["SheetRow"]] + [r[c] for c in STAGING_COLUMNS])
            for s in sheets for r in s["rows"]]
    put("order_rows", rows, STAGING_SCHEMA)
    put("prior_delivery", prior_delivery, DELIVERY_SCHEMA)
    put("prior_product", prior_product, PRODUCT_SCHEMA)
    put("prior_payment", prior_payment, PAYMENT_SCHEMA)
    put("prior_fact", prior_fact, FACT_SCHEMA)
    put("quality_rules", standard_rules() if rules is None else rules, RULES_SCHEMA)
    return folder
