"""Every published version of the star against sheet-by-sheet replays in DuckDB."""

import json
import os

import pytest
from sheetwise.plans import loading
from sheetwise.sources.tables import STAR_SCHEMAS
from tests.builders import BASE, sheet, write_tables
from tests.oracle import norm, rows_of_spark
from tests.test_replay_sequential import sequential_replay

TABLES = {"fact_orders": "cur_prior_fact", "dim_delivery_details": "cur_prior_delivery",
          "dim_product_details": "cur_prior_product", "dim_payment_details": "cur_prior_payment"}


def replayed(folder, sheets=None, without=None):
    con, log = sequential_replay(folder, sheets, without)
    stars = {}
    for name, table in TABLES.items():
        columns = ", ".join(f.name for f in STAR_SCHEMAS[name].fields)
        rows = con.execute(f"SELECT {columns} FROM {table}").fetchall()
        stars[name] = sorted((tuple(map(norm, r)) for r in rows), key=repr)
    return stars, log


def star_rows(star):
    return {name: rows_of_spark(df) for name, df in star.items()}


def test_new_delivery_rows_take_the_first_row_of_equal_orders(spark, workdir):
    rows = [dict(BASE[0], OrderNumber=None, DeliveryContactNumber="2"), dict(BASE[0], DeliveryContactNumber="9"),
            dict(BASE[0], DeliveryContactNumber="1")]
    folder = write_tables(spark, workdir + "/in", [sheet(1, "2024-01-01", rows)])
    assert [r.DeliveryContactNumber for r in loading.scd2_insert(spark, folder, 1).collect()] == ["9"]
