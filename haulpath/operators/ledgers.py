"""Freight ledgers built from the finance charge feeds.

Five feeds arrive stacked in one table, told apart by `feed`: carrier
invoices, EDI charges and unmatched moves for stock transfers (STO), and
carrier invoices and unmatched moves for linehaul (LH).  Each feed has yearly
classification rules that assign an expense class and 0/1 trailer flags, and
every charge row has its origin and destination resolved to facilities and a
ship lane.

All rule tests follow SQL three-valued logic: a NULL text fails both
"contains" and "does not contain", so a charge with no PO number is left
unclassified rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpath.functions import icontains
from haulpath.functions.parse import has_sql

CURRENT_YEAR = 2025
PRIOR_YEAR = 2024
BUSINESSES = ("HDS", "HDP")
YARD_CLASS = "Yard/ Shuttle Moves"
RETURN_CLASS = "Return Trailer"
# Carrier codes whose shuttle charges are not yard moves on EDI charges, and
# the wider list that keeps prior-year shuttle charges out of the EDI feed.
EDI_SHUTTLE_EXCLUDED = ("ACXM", "NRLG")
EDI_PRIOR_SHUTTLE_EXCLUDED = ("NRLG", "CCGY", "ACXM")

STO_FEEDS = ("sto_invoice", "sto_edi", "sto_activity")
LH_FEEDS = ("lh_invoice", "lh_activity")

STO_CLASS_COLUMNS = [
    "feed", "bol", "po_number", "pro_number", "bu", "ship_year", "ship_week", "amount",
    "sto_expense", "hds_transfer_trl", "hdp_transfer_trl", "yard_shuttle_moves_trl",
    "return_trl", "sto_trl", "mode_group",
]
LH_CLASS_COLUMNS = [
    "feed", "bol", "po_number", "pro_number", "bu", "ship_year", "ship_week", "amount",
    "lh_expense", "contract_trl", "overflow_trl", "return_trl", "lh_trl", "mode_group",
]
LANE_COLUMNS = [
    "origin_plant_name", "origin_xd_flag", "origin_plant_id", "dest_plant_name",
    "dest_xd_flag", "dest_source_business", "dest_plant_id", "ship_lane",
]


def _sto_class(df: DataFrame, rows: str, expense: str, flags: dict[str, str]) -> DataFrame:
    """Applies one feed's transfer rules, given as SQL conditions."""
    out = df.filter(F.expr(rows)).withColumns(
        {"sto_expense": F.expr(expense), **{k: F.expr(f"CASE WHEN {v} THEN 1 ELSE 0 END") for k, v in flags.items()}}
    )
    return out.withColumns(
        {
            "sto_trl": F.expr("CASE WHEN sto_expense IS NOT NULL THEN 1 ELSE 0 END"),
            "mode_group": F.expr("CASE WHEN sto_expense IS NOT NULL THEN 'STO' END"),
        }
    )


def _in(values: tuple[str, ...]) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


def _has(col: str, word: str) -> str:
    return has_sql(col, word)


def _no_bd(col: str) -> str:
    return f"NOT {has_sql(col, 'BD')}"


# --- stock-transfer rules ---------------------------------------------------------------


def sto_invoice_rules(current_year: int = CURRENT_YEAR, prior_year: int = PRIOR_YEAR) -> tuple[str, str, dict[str, str]]:
    """Rows, expense class and trailer flags of carrier invoices for
    transfers, as SQL conditions."""
    rows = (
        f"feed = 'sto_invoice' AND (ship_year = {current_year} "
        f"OR (ship_year = {prior_year} AND gl_account_match IN ('Transfer', 'Shuttle')))"
    )
    t = "gl_account_match = 'Transfer'"
    plain = f"NOT {_has('po_number', 'rtn')} AND NOT {_has('po_number', 'yard')} AND NOT {_has('po_number', 'shuttle')}"
    yard = f"{t} AND ({_has('po_number', 'yard')} OR {_has('po_number', 'shuttle')})"
    ret = f"{t} AND {_has('po_number', 'rtn')}"
    expense = (
        f"CASE WHEN bu IN {_in(BUSINESSES)} AND {t} AND {plain} THEN concat(bu, ' TRANSFER') "
        f"WHEN {yard} THEN '{YARD_CLASS}' WHEN {ret} THEN '{RETURN_CLASS}' END"
    )
    transfer_extra = (
        f"((ship_year = {current_year} AND {_no_bd('invoice_scac')}) "
        f"OR (ship_year = {prior_year} AND {_no_bd('pro_number')}))"
    )
    other_extra = f"(ship_year = {current_year} OR (ship_year = {prior_year} AND {_no_bd('pro_number')}))"
    flags = {
        "hds_transfer_trl": f"bu = 'HDS' AND {t} AND {plain} AND {transfer_extra}",
        "hdp_transfer_trl": f"bu = 'HDP' AND {t} AND {plain} AND {transfer_extra}",
        "yard_shuttle_moves_trl": f"{yard} AND {other_extra}",
        "return_trl": f"{ret} AND {other_extra}",
    }
    return rows, expense, flags


def classify_sto_invoices(charges: DataFrame, current_year: int = CURRENT_YEAR, prior_year: int = PRIOR_YEAR) -> DataFrame:
    """Carrier invoices for transfers: current-year rows, and prior-year rows
    posted to a transfer or shuttle account.  Classes: '<BU> TRANSFER',
    yard/shuttle moves and return trailers, first match winning."""
    return _sto_class(charges, *sto_invoice_rules(current_year, prior_year))


def sto_edi_rules(current_year: int = CURRENT_YEAR, prior_year: int = PRIOR_YEAR) -> tuple[str, str, dict[str, str]]:
    """Rows, expense class and trailer flags of EDI transfer charges."""
    rows = (
        f"feed = 'sto_edi' AND (ship_year = {current_year} OR (ship_year = {prior_year} "
        f"AND (gl_account_match = 'Transfer' OR (gl_account_match = 'Shuttle' "
        f"AND invoice_scac NOT IN {_in(EDI_PRIOR_SHUTTLE_EXCLUDED)}))))"
    )
    transfer = "gl_account_match = 'Transfer' AND carrier_mode <> 'Small Package'"
    yard = f"gl_account_match = 'Shuttle' AND invoice_scac NOT IN {_in(EDI_SHUTTLE_EXCLUDED)}"
    expense = (
        f"CASE WHEN bu IN {_in(BUSINESSES)} AND {transfer} THEN concat(bu, ' TRANSFER') "
        f"WHEN {yard} THEN '{YARD_CLASS}' END"
    )
    prior_extra = f"(ship_year <> {prior_year} OR {_no_bd('pro_number')})"
    flags = {
        "hds_transfer_trl": f"bu = 'HDS' AND {transfer} AND {_no_bd('invoice_scac')} AND {prior_extra}",
        "hdp_transfer_trl": f"bu = 'HDP' AND {transfer} AND {_no_bd('invoice_scac')} AND {prior_extra}",
        "yard_shuttle_moves_trl": f"{yard} AND {prior_extra}",
        "return_trl": "FALSE",
    }
    return rows, expense, flags


def classify_sto_edi(charges: DataFrame, current_year: int = CURRENT_YEAR, prior_year: int = PRIOR_YEAR) -> DataFrame:
    """Electronic transfer charges: transfers that are not small-package moves,
    and shuttle charges outside the excluded carriers as yard moves.  EDI
    charges are never return trailers."""
    return _sto_class(charges, *sto_edi_rules(current_year, prior_year))


def sto_activity_rules(current_year: int = CURRENT_YEAR) -> tuple[str, str, dict[str, str]]:
    """Rows, expense class and trailer flags of unmatched transfer moves."""
    rows = f"feed = 'sto_activity' AND ship_year = {current_year}"
    u = "match = 'No Match'"
    rtn, yard = _has("po_number", "rtn"), _has("po_number", "yard")
    transfer = f"{u} AND NOT {rtn} AND NOT {yard}"
    yard_cond = f"{u} AND {yard} AND NOT {rtn}"
    return_cond = f"{u} AND {rtn} AND NOT {yard}"
    expense = (
        f"CASE WHEN bu IN {_in(BUSINESSES)} AND {transfer} THEN concat(bu, ' TRANSFER') "
        f"WHEN {yard_cond} THEN '{YARD_CLASS}' WHEN {return_cond} THEN '{RETURN_CLASS}' END"
    )
    flags = {
        "hds_transfer_trl": f"bu = 'HDS' AND {transfer}",
        "hdp_transfer_trl": f"bu = 'HDP' AND {transfer}",
        "yard_shuttle_moves_trl": yard_cond,
        "return_trl": return_cond,
    }
    return rows, expense, flags


def classify_sto_activity(charges: DataFrame, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Transfer moves with no matching invoice ('No Match'), current year.
    The amount is the carrier charge."""
    return _sto_class(charges, *sto_activity_rules(current_year))


# --- linehaul rules -----------------------------------------------------------------------


def lh_rules(feed: str, current_year: int = CURRENT_YEAR) -> tuple[str, str, dict[str, str]]:
    """Rows, expense class and trailer flags of a linehaul feed, as SQL.
    Invoices: trailer flags count only current-year invoices whose PRO
    number has no 'BD'.  Unmatched moves: only 'No Match' rows qualify."""
    rows = f"feed = '{feed}' AND bu IN {_in(BUSINESSES)}"
    if feed == "lh_invoice":
        gate, flag_gate, trl_gate = "TRUE", f"ship_year = {current_year} AND {_no_bd('pro_number')}", "TRUE"
    else:
        gate = "invoice_match = 'No Match'"
        flag_gate, trl_gate = "TRUE", gate
    live = f"NOT {_has('bol', 'cancelled')}"
    ov, rt = _has("po_number", "overflow"), _has("po_number", "rtn")
    contract = f"{gate} AND {live} AND NOT {ov} AND NOT {rt}"
    overflow = f"{gate} AND {live} AND {ov}"
    ret = f"{gate} AND {live} AND {rt}"
    expense = f"CASE WHEN {contract} THEN 'Contract' WHEN {overflow} THEN 'Overflow' WHEN {ret} THEN 'Return' END"
    flags = {
        "contract_trl": f"{contract} AND {flag_gate}",
        "overflow_trl": f"{overflow} AND {flag_gate}",
        "return_trl": f"{ret} AND {flag_gate}",
        "lh_trl": f"{trl_gate} AND {live} AND po_number IS NOT NULL",
    }
    return rows, expense, flags


def _lh_class(df: DataFrame, rows: str, expense: str, flags: dict[str, str]) -> DataFrame:
    return df.filter(F.expr(rows)).withColumns(
        {"lh_expense": F.expr(expense), **{k: F.expr(f"CASE WHEN {v} THEN 1 ELSE 0 END") for k, v in flags.items()}}
    ).withColumn("mode_group", F.expr("CASE WHEN lh_expense IS NOT NULL THEN 'LH' END"))


def classify_lh_invoices(charges: DataFrame, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Linehaul carrier invoices of the two businesses as Contract, Overflow or
    Return loads.  Trailer flags count only current-year invoices whose PRO
    number has no 'BD'; earlier years keep the class with flags 0."""
    return _lh_class(charges, *lh_rules("lh_invoice", current_year))


def classify_lh_activity(charges: DataFrame) -> DataFrame:
    """Linehaul moves of the two businesses with no matching invoice
    ('No Match'); the amount is the carrier charge."""
    return _lh_class(charges, *lh_rules("lh_activity"))


# --- lane resolution ----------------------------------------------------------------------


def fallback_plant_sql(c2: str) -> str:
    """Plant id read from a DC name: after a 'PRO' prefix up to the first
    dash ('' when there is none), otherwise the text before the first dash."""
    return (
        f"CASE WHEN startswith({c2}, 'PRO') THEN (CASE WHEN instr({c2}, '-') > 0 "
        f"THEN substring({c2}, 4, greatest(instr({c2}, '-') - 4, 0)) ELSE '' END) "
        f"ELSE substring_index({c2}, '-', 1) END"
    )


def _site_side(sites: DataFrame, prefix: str) -> DataFrame:
    return sites.selectExpr(
        f"c1 AS {prefix}_c1", f"zip_5 AS {prefix}_zip5", f"c2 AS {prefix}_c2", f"c2_org AS {prefix}_org",
        f"xd_flag AS {prefix}_xd", f"sto_transactional_id AS {prefix}_sto_id",
        f"lh_transactional_id AS {prefix}_lh_id",
    )


def with_lane(charges: DataFrame, sites: DataFrame, mode_group: str = "mode_group") -> DataFrame:
    """Adds facility matches and the ship lane to charge rows.

    Each end matches sites on exact name and the ZIP text before its first
    dash; several matches give several rows.  The origin id is the site's
    transfer id, the destination id its linehaul id when the SQL expression
    `mode_group` is 'LH' and its transfer id otherwise; a site without the
    id falls back to the plant id in its DC name.  An unmatched end leaves
    the lane NULL.  The sites dimension is small enough for Spark to
    broadcast, so a hot lane costs no shuffle here."""
    o, d = _site_side(sites, "_o"), _site_side(sites, "_d")
    df = charges.join(
        o, F.expr("origin_name = _o_c1 AND substring_index(origin_zip, '-', 1) = _o_zip5"), "left"
    ).join(d, F.expr("dest_name = _d_c1 AND substring_index(dest_zip, '-', 1) = _d_zip5"), "left")
    origin_id = f"coalesce(_o_sto_id, {fallback_plant_sql('_o_c2')})"
    dest_id = (
        f"coalesce(CASE WHEN {mode_group} = 'LH' THEN _d_lh_id ELSE _d_sto_id END, {fallback_plant_sql('_d_c2')})"
    )
    df = df.withColumns(
        {
            "origin_plant_name": F.expr("_o_c2"),
            "origin_xd_flag": F.expr("_o_xd"),
            "origin_plant_id": F.expr(origin_id),
            "dest_plant_name": F.expr("_d_c2"),
            "dest_xd_flag": F.expr("_d_xd"),
            "dest_source_business": F.expr("_d_org"),
            "dest_plant_id": F.expr(dest_id),
        }
    ).withColumn("ship_lane", F.expr("concat(origin_plant_id, '-', dest_plant_id)"))
    return df.drop(*[c for c in df.columns if c.startswith("_o_") or c.startswith("_d_")])


# 'LH' for linehaul feeds, 'STO' for the rest.
FEED_MODE = "CASE WHEN startswith(feed, 'lh') THEN 'LH' ELSE 'STO' END"


def resolve_lane(charges: DataFrame, sites: DataFrame) -> DataFrame:
    """Every charge row with its facility matches, plant ids and ship lane."""
    return with_lane(charges, sites, f"({FEED_MODE})").select(
        "feed", "bol", "amount", *LANE_COLUMNS
    )


# --- classified charges and ledgers ----------------------------------------------------------


def _by_feed(df: DataFrame, rules: list[tuple[str, str, dict[str, str]]], expense_col: str) -> DataFrame:
    """Applies several feeds' rules in one pass: the rows of any of them,
    with each column a CASE over the (mutually exclusive) feed conditions."""
    rows = " OR ".join(f"({r})" for r, _, _ in rules)
    columns = {expense_col: "CASE " + " ".join(f"WHEN {r} THEN ({e})" for r, e, _ in rules) + " END"}
    for flag in rules[0][2]:
        columns[flag] = "CASE " + " ".join(f"WHEN {r} THEN (CASE WHEN {f[flag]} THEN 1 ELSE 0 END)" for r, _, f in rules) + " END"
    return df.filter(F.expr(rows)).withColumns({k: F.expr(v) for k, v in columns.items()})


def classify_sto_feeds(charges: DataFrame, current_year: int = CURRENT_YEAR, prior_year: int = PRIOR_YEAR) -> DataFrame:
    """All three transfer feeds classified by their own rules in one pass."""
    rules = [sto_invoice_rules(current_year, prior_year), sto_edi_rules(current_year, prior_year), sto_activity_rules(current_year)]
    out = _by_feed(charges, rules, "sto_expense")
    return out.withColumns(
        {
            "sto_trl": F.expr("CASE WHEN sto_expense IS NOT NULL THEN 1 ELSE 0 END"),
            "mode_group": F.expr("CASE WHEN sto_expense IS NOT NULL THEN 'STO' END"),
        }
    )


def classify_lh_feeds(charges: DataFrame, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Both linehaul feeds classified by their own rules in one pass."""
    out = _by_feed(charges, [lh_rules("lh_invoice", current_year), lh_rules("lh_activity")], "lh_expense")
    return out.withColumn("mode_group", F.expr("CASE WHEN lh_expense IS NOT NULL THEN 'LH' END"))


def _one_pass(rules: list[tuple[str, str, dict[str, str]]], trl_flag: str) -> tuple[str, str, str]:
    """Row filter, expense and trailer flag of several feeds' rules in one
    CASE over the (mutually exclusive) feed conditions."""
    rows = " OR ".join(f"({r})" for r, _, _ in rules)
    expense = "CASE " + " ".join(f"WHEN {r} THEN ({e})" for r, e, _ in rules) + " END"
    if trl_flag == "sto_trl":
        trl = "1"
    else:
        trl = "CASE " + " ".join(f"WHEN {r} THEN (CASE WHEN {f[trl_flag]} THEN 1 ELSE 0 END)" for r, _, f in rules) + " END"
    return rows, expense, trl


def classified_charges(
    charges: DataFrame,
    sites: DataFrame,
    current_year: int = CURRENT_YEAR,
    prior_year: int = PRIOR_YEAR,
    drop_resent: bool = True,
) -> DataFrame:
    """Charges that received a class, from all five feeds, with their lane.

    Columns: feed, bol, po_number, ship_year, ship_period, ship_week,
    mode_group, trl (the feed's trailer flag), amount, carrier_mode, expense
    and the lane columns.  Transfer feeds are re-sent, so each distinct
    transfer row counts once; linehaul rows count as they come.  A caller that
    takes distinct rows of fewer columns afterwards turns `drop_resent` off and
    saves a shuffle of whole rows.  Each side is classified in one pass over its
    rows, whatever the feed."""
    sto_rows, sto_expense, sto_trl = _one_pass(
        [sto_invoice_rules(current_year, prior_year), sto_edi_rules(current_year, prior_year), sto_activity_rules(current_year)],
        "sto_trl",
    )
    lh_rows, lh_expense, lh_trl = _one_pass([lh_rules("lh_invoice", current_year), lh_rules("lh_activity")], "lh_trl")
    cols = [
        "feed", "bol", "po_number", "ship_year", "ship_period", "ship_week", "mode_group", "trl",
        "amount", "carrier_mode", "expense", "origin_name", "origin_zip", "dest_name", "dest_zip",
    ]
    transfers = charges.filter(F.col("feed").isin(*STO_FEEDS))
    sto = (
        (transfers.distinct() if drop_resent else transfers)
        .filter(F.expr(sto_rows))
        .withColumn("expense", F.expr(sto_expense))
        .filter(F.col("expense").isNotNull())
        .withColumns({"trl": F.expr(sto_trl), "mode_group": F.lit("STO")})
        .select(*cols)
    )
    lh = (
        charges.filter(F.expr(lh_rows))
        .withColumn("expense", F.expr(lh_expense))
        .filter(F.col("expense").isNotNull())
        .withColumns({"trl": F.expr(lh_trl), "mode_group": F.lit("LH")})
        .select(*cols)
    )
    return with_lane(sto.unionByName(lh), sites).drop("origin_name", "origin_zip", "dest_name", "dest_zip")


STO_LEDGER_COLUMNS = [
    "source_table", "bol", "po_number", "pro_number", "bu", "ship_year", "ship_period", "ship_week",
    "create_date", "origin_name", "origin_code", "origin_zip", "origin_cc", "origin_reporting_dc_name",
    "dest_name", "dest_code", "dest_zip", "dest_cc", "dest_dc_name", "division", "region", "network",
    "actual_ship", "actual_ship_2", "settlement_total", "carrier_mode", "sto_expense",
    "hds_transfer_trl", "hdp_transfer_trl", "yard_shuttle_moves_trl", "return_trl", "sto_trl",
    "mode_group", *LANE_COLUMNS,
]

LH_LEDGER_COLUMNS = [
    "data_source", "bol", "po_number", "pro_number", "bu", "ship_year", "ship_period", "ship_week",
    "create_date", "origin_name", "origin_code", "origin_zip", "dest_name", "dest_code", "dest_zip",
    "division", "region", "network", "origin_cc", "origin_reporting_dc_name", "dest_cc",
    "dest_dc_name", "actual_ship", "actual_ship_2", "invoice_number", "invoice_gl", "invoice_date",
    "extract_date", "invoice_weight", "owner", "carrier_mode", "gl_account_match", "invoice_scac",
    "carrier_scac", "invoice_match", "settlement_total", "lh_expense", "contract_trl",
    "overflow_trl", "return_trl", "lh_trl", "mode_group", *LANE_COLUMNS,
]


def _source_tag() -> Column:
    """Source of a ledger row: its ship year and feed, e.g. '2025_sto_invoice'."""
    return F.expr("concat(CAST(ship_year AS string), '_', feed)")


def sto_ledger(
    charges: DataFrame,
    sites: DataFrame,
    current_year: int = CURRENT_YEAR,
    prior_year: int = PRIOR_YEAR,
    merge_alike: bool = True,
) -> DataFrame:
    """The stock-transfer ledger: the three transfer feeds classified by their
    yearly rules, lanes resolved, each tagged with its source (year and
    feed), deduplicated on the ledger columns and stacked.  Unclassified
    rows stay, so the ledger reconciles to the feeds.

    Charges can differ only in columns that the ledger does not keep.  Without
    `merge_alike` each of them stays, and only re-sent rows are dropped, so that
    sums over the ledger equal those over the feeds."""
    transfers = charges if merge_alike else charges.filter(F.col("feed").isin(*STO_FEEDS)).distinct()
    stacked = (
        classify_sto_feeds(transfers, current_year, prior_year)
        .withColumn("source_table", _source_tag())
        .withColumnRenamed("amount", "settlement_total")
    )
    ledger = with_lane(stacked, sites).select(*STO_LEDGER_COLUMNS)
    return ledger.distinct() if merge_alike else ledger


def lh_ledger(charges: DataFrame, sites: DataFrame, current_year: int = CURRENT_YEAR) -> DataFrame:
    """The linehaul ledger: invoices and unmatched moves classified, lanes
    resolved, tagged with their source and stacked without deduplication.
    Columns a feed does not carry are NULL."""
    stacked = (
        classify_lh_feeds(charges, current_year)
        .withColumn("data_source", _source_tag())
        .withColumnRenamed("amount", "settlement_total")
    )
    return with_lane(stacked, sites).select(*LH_LEDGER_COLUMNS)


# --- feed checks -------------------------------------------------------------------------------

CHECKS = ("repeat", "null_amount", "null_bol", "cancelled", "unmatched_origin", "unmatched_dest")


def _site_keys(sites: DataFrame, name: str, zip_col: str, flag: str) -> DataFrame:
    return sites.select(F.col("c1").alias(name), F.col("zip_5").alias(zip_col)).distinct().withColumn(flag, F.lit(True))


def charge_feed_failures(charges: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct charge rows with their number of copies and the list of
    checks each fails.  Rows are grouped on all columns first, so exact
    re-sends collapse map-side before any shuffle."""
    cols = charges.columns
    grouped = charges.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    o = _site_keys(sites, "_on", "_oz", "_o_ok")
    d = _site_keys(sites, "_dn", "_dz", "_d_ok")
    df = grouped.join(
        o,
        (F.col("origin_name") == F.col("_on")) & (F.substring_index("origin_zip", "-", 1) == F.col("_oz")),
        "left",
    ).join(
        d,
        (F.col("dest_name") == F.col("_dn")) & (F.substring_index("dest_zip", "-", 1) == F.col("_dz")),
        "left",
    )
    checks = F.array(
        F.when(F.col("copies") > 1, F.lit("repeat")),
        F.when(F.col("amount").isNull(), F.lit("null_amount")),
        F.when(F.col("bol").isNull(), F.lit("null_bol")),
        F.when(icontains("bol", "cancel"), F.lit("cancelled")),
        F.when(F.col("_o_ok").isNull(), F.lit("unmatched_origin")),
        F.when(F.col("_d_ok").isNull(), F.lit("unmatched_dest")),
    )
    return df.withColumn("failed_checks", F.filter(checks, lambda x: x.isNotNull())).select(
        *cols, "copies", "failed_checks"
    )


def charge_feed_quarantine(failures: DataFrame) -> DataFrame:
    """One row per failing distinct charge row and failed check."""
    return failures.filter(F.size("failed_checks") > 0).select(
        *[c for c in failures.columns if c != "failed_checks"], F.explode("failed_checks").alias("failed_check")
    )


def charge_feed_checks(charges: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Data-quality counts per feed: rows, repeated rows beyond the first
    copy, NULL amounts, NULL BOLs, cancelled BOLs, and ends that match no
    facility.  The failures are those of `charge_feed_quarantine`."""

    def count_failing(check: str, amount: Column) -> Column:
        return F.sum(F.when(F.col("failed_check") == check, amount)).cast("long")

    n = F.col("copies")
    failed = quarantine.groupBy("feed").agg(
        count_failing("repeat", n - 1).alias("repeat_rows"), *(count_failing(check, n).alias(check) for check in CHECKS[1:])
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in failed.columns[1:]]
    return charges.groupBy("feed").agg(F.count(F.lit(1)).alias("rows")).join(failed, "feed", "left").select("feed", "rows", *counts)


def ledger_charges(sto: DataFrame, lh: DataFrame) -> DataFrame:
    """Classified rows of the two stored ledgers in the shape of
    `classified_charges` (trl is the ledger's trailer flag)."""
    cols = ["bol", "ship_year", "ship_period", "ship_week", "mode_group", "trl", "amount", "carrier_mode", "ship_lane"]
    s = sto.filter(F.col("mode_group") == "STO").select(
        *[F.col(c) for c in ("bol", "ship_year", "ship_period", "ship_week", "mode_group")],
        F.col("sto_trl").alias("trl"), F.col("settlement_total").alias("amount"), "carrier_mode", "ship_lane",
    )
    h = lh.filter(F.col("mode_group") == "LH").select(
        *[F.col(c) for c in ("bol", "ship_year", "ship_period", "ship_week", "mode_group")],
        F.col("lh_trl").alias("trl"), F.col("settlement_total").alias("amount"), "carrier_mode", "ship_lane",
    )
    return s.select(*cols).unionByName(h.select(*cols))


def charge_class_totals(charges: DataFrame, current_year: int = CURRENT_YEAR, prior_year: int = PRIOR_YEAR) -> DataFrame:
    """Charges, trailers and spend per feed, ship year and expense class
    (NULL for charges the rules leave unclassified), straight from the
    yearly rules and before lane resolution, so the ledgers can be
    reconciled with the feeds they come from."""
    sto = classify_sto_feeds(charges, current_year, prior_year).select(
        "feed", "ship_year", F.col("sto_expense").alias("expense_class"), F.col("sto_trl").alias("trl"), "amount"
    )
    lh = classify_lh_feeds(charges, current_year).select(
        "feed", "ship_year", F.col("lh_expense").alias("expense_class"), F.col("lh_trl").alias("trl"), "amount"
    )
    return sto.unionByName(lh).groupBy("feed", "ship_year", "expense_class").agg(
        F.count(F.lit(1)).alias("charges"),
        F.sum("trl").cast("long").alias("trailers"),
        F.sum("amount").cast("decimal(28,2)").alias("spend"),
    )


# --- facilities without a site -----------------------------------------------------------------


def _bare(name: str) -> Column:
    """A name in lower case without white space; NULL counts as empty."""
    return F.regexp_replace(F.lower(F.coalesce(F.col(name), F.lit(""))), r"\s+", "")


def unresolved_facilities(charges: DataFrame, sites: DataFrame) -> DataFrame:
    """Facility names and ZIPs of charges that no site has, with their charges and
    spend, and the site of that ZIP whose name is spelled most alike.

    A charge counts once for a facility, also if it is both its ends.  Charges are
    summed per facility before any join, so a busy one is a single row there."""
    ends = F.array_distinct(
        F.array(*(F.struct(F.col(f"{end}_name").alias("facility_name"), F.substring_index(f"{end}_zip", "-", 1).alias("zip_5")) for end in ("origin", "dest")))
    )
    facilities = (
        charges.select("amount", F.explode(ends).alias("end"))
        .groupBy("end.facility_name", "end.zip_5")
        .agg(F.count(F.lit(1)).alias("charges"), F.sum("amount").cast("decimal(28,2)").alias("amount"))
    )
    known = sites.select(F.col("c1").alias("facility_name"), "zip_5").distinct()
    unknown = facilities.join(known, ["facility_name", "zip_5"], "left_anti")
    nearby = unknown.join(known.withColumnRenamed("facility_name", "site_name"), "zip_5", "left")
    edits = F.levenshtein(_bare("facility_name"), _bare("site_name"))
    best = F.min(F.when(F.col("site_name").isNotNull(), F.struct(edits.alias("edits"), F.col("site_name"))))
    return nearby.groupBy("facility_name", "zip_5", "charges", "amount").agg(best.alias("best")).select(
        "facility_name", "zip_5", "charges", "amount", F.col("best.site_name").alias("suggested_name"), F.col("best.edits").alias("edits")
    )
