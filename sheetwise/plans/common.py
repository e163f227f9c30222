"""Building blocks shared by the query jobs: the gate over all sheets and sheet choice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.operators.loads import stage_rows
from sheetwise.operators.quality import Rule, collect_rules, evaluate_rules, gate_verdicts
from sheetwise.sources.tables import Tables


def rules_of(t: Tables) -> list[Rule]:
    return collect_rules(t.rules)


def quality(t: Tables, rules: list[Rule] | None = None) -> DataFrame:
    """Every rule's verdict on every received sheet (with severity)."""
    return evaluate_rules(t.sheets, t.rows, rules if rules is not None else rules_of(t))


def verdicts(t: Tables, rules: list[Rule] | None = None) -> DataFrame:
    """BatchId, passed, failed_rules for every received sheet."""
    return gate_verdicts(quality(t, rules))


def accepted_staged(t: Tables, gate: DataFrame | None = None) -> DataFrame:
    """Rows of every sheet that passes the gate, with arrival order and load date."""
    gate = gate if gate is not None else verdicts(t)
    ok = gate.filter("passed").select("BatchId")
    sheets = t.sheets.join(ok, "BatchId", "left_semi")
    return stage_rows(t.rows, sheets)


def loadable_sheets(t: Tables, gate: DataFrame) -> DataFrame:
    """Received sheets that pass the gate and have rows.

    Ids are made distinct where rows are read. Those of all rows would take next to no space when
    shuffled, so adaptive execution would have a single task sort them.
    """
    return (t.sheets.join(gate.filter("passed").select("BatchId"), "BatchId", "left_semi")
            .join(t.rows.select("BatchId").distinct(), "BatchId", "left_semi"))


def choose_sheet(t: Tables, gate: DataFrame | None = None) -> int | None:
    """The sheet a single-sheet job loads when none is named.

    It is the earliest received sheet, by ReceivedAt then BatchId, that has rows and
    passes the gate: the sheet the next incremental run over the prior star would
    load. None when there is no such sheet; the job then has nothing to load.
    All sheets are gated in one aggregate; name the sheet to save that.
    """
    gate = gate if gate is not None else verdicts(t)
    best = loadable_sheets(t, gate).agg(F.min(F.struct("ReceivedAt", "BatchId")).alias("first")).first()[0]
    return None if best is None else int(best["BatchId"])


def one_sheet(t: Tables, batch_id: int | None) -> DataFrame:
    """The rows of one sheet, staged with its arrival order and load date; None has no rows."""
    own = F.col("BatchId") == F.lit(batch_id).cast("bigint")
    return stage_rows(t.rows.filter(own), t.sheets.filter(own))


# ---------------------------------------------------------------- SQL pieces
# DuckDB text shared by the SQL statements of the query results: the normalised key, the strict
# PaymentDate parser, the gate spelled out column by column, and the sheet that a
# single-sheet job loads when none is named.

def sql_nk(col: str) -> str:
    """Normalised key in DuckDB: outer spaces removed, then lower-cased.

    DuckDB lower-cases one code point to one, while Spark (like Java and Python) uses
    the full Unicode mapping, where U+0130 (capital I with dot above) becomes 'i'
    followed by U+0307; the replacement makes the two agree.
    """
    return f"lower(replace(trim({col}, ' '), chr(304), 'i' || chr(775)))"


def sql_parse_date(col: str) -> str:
    """PaymentDate text as a date in DuckDB: yyyy-MM-dd or dd/MM/yyyy, else null."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END")


def sql_utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


REQUIRED_COLUMNS = ["OrderNumber", "ClientName", "ProductName", "ProductType", "UnitPrice",
                    "ProductQuantity", "TotalPrice", "Currency", "DeliveryAddress",
                    "DeliveryPostcode", "PaymentType", "PaymentBillingCode", "PaymentDate"]

GATE_SQL = f"""
sheet_faults AS (
  SELECT BatchId,
         (COUNT(OrderNumber) > COUNT(DISTINCT OrderNumber))::INT
         + {" + ".join(f"(COUNT(*) FILTER (WHERE {c} IS NULL) > 0)::INT" for c in REQUIRED_COLUMNS)}
         + (COUNT(*) FILTER (WHERE PaymentDate IS NOT NULL
                             AND ({sql_parse_date("PaymentDate")}) IS NULL) > 0)::INT
         + (COUNT(*) FILTER (WHERE UnitPrice * ProductQuantity <> TotalPrice) > 0)::INT
           AS failed_rules
  FROM order_rows GROUP BY BatchId),
gate AS (
  SELECT s.BatchId, s.ReceivedAt, CAST(COALESCE(f.failed_rules, 0) AS BIGINT) AS failed_rules,
         COALESCE(f.failed_rules, 0) = 0 AS passed
  FROM order_sheets s LEFT JOIN sheet_faults f USING (BatchId))"""

CHOSEN_SHEET_SQL = f"""{GATE_SQL},
chosen AS (
  SELECT BatchId, ReceivedAt, passed, {sql_utc_date("ReceivedAt")} AS as_of FROM gate
  WHERE passed AND BatchId IN (SELECT BatchId FROM order_rows)
  ORDER BY ReceivedAt, BatchId LIMIT 1),
b AS (SELECT r.* FROM order_rows r WHERE r.BatchId = (SELECT BatchId FROM chosen))"""
