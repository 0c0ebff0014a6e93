from decimal import Decimal

from haulpath.operators import lanes as W
from haulpath.operators import ledgers as L
from tests.rows import table

SITES = [
    {"c1": "DC ONE", "zip_5": "12345", "c2": "PRO12-North DC", "c2_plant_id": "P12", "state": "GA"},
    {"c1": "DC TWO", "zip_5": "54321", "c2": "AB01-South DC", "c2_plant_id": "AB01", "state": "TX",
     "lh_transactional_id": "L77"},
    {"c1": "DC THREE", "zip_5": "11111", "c2": "PRO9", "c2_plant_id": "P9", "state": "FL"},
]


def charge(**kw):
    base = {"feed": "sto_invoice", "bol": "STO1", "po_number": "4500", "bu": "HDS", "ship_year": 2025,
            "ship_period": "MAR", "ship_week": 5, "create_date": "2025-03-01", "origin_name": "DC ONE",
            "origin_zip": "12345-6789", "dest_name": "DC TWO", "dest_zip": "54321", "amount": Decimal("100.00"),
            "gl_account_match": "Transfer", "invoice_scac": "ABCD", "carrier_mode": "Truckload"}
    base.update(kw)
    return base


def test_lane_resolution_uses_ids_then_dc_name_fallback(spark):
    feed = table(spark, "charge_feed", [
        charge(),
        charge(feed="lh_invoice"),
        charge(dest_name="DC THREE", dest_zip="11111"),
        charge(origin_name="dc one"),
    ])
    rows = L.resolve_lane(feed, table(spark, "sites", SITES)).collect()
    lanes = [(r.feed, r.origin_plant_id, r.dest_plant_id, r.ship_lane) for r in rows]
    assert ("sto_invoice", "12", "AB01", "12-AB01") in lanes
    assert ("lh_invoice", "12", "L77", "12-L77") in lanes
    assert ("sto_invoice", "12", "", "12-") in lanes
    assert ("sto_invoice", None, "AB01", None) in lanes


def test_sto_invoice_rules(spark):
    feed = table(spark, "charge_feed", [
        charge(po_number="yard RTN"),
        charge(po_number="4500", invoice_scac="XBDX"),
        charge(po_number=None),
        charge(po_number="rtn 1", bu="HDP"),
        charge(ship_year=2024, gl_account_match="Other"),
        charge(ship_year=2024, pro_number="bd9", po_number="shuttle"),
    ])
    out = [(r.po_number, r.sto_expense, r.hds_transfer_trl, r.yard_shuttle_moves_trl, r.return_trl, r.sto_trl, r.mode_group)
           for r in L.classify_sto_invoices(feed).collect()]
    assert ("yard RTN", "Yard/ Shuttle Moves", 0, 1, 1, 1, "STO") in out
    assert ("4500", "HDS TRANSFER", 0, 0, 0, 1, "STO") in out
    assert (None, None, 0, 0, 0, 0, None) in out
    assert ("rtn 1", "Return Trailer", 0, 0, 1, 1, "STO") in out
    assert ("shuttle", "Yard/ Shuttle Moves", 0, 0, 0, 1, "STO") in out
    assert len(out) == 5


def test_unmatched_transfer_with_yard_and_return_gets_no_class(spark):
    feed = table(spark, "charge_feed", [
        charge(feed="sto_activity", match="No Match", po_number="yard RTN"),
        charge(feed="sto_activity", match="No Match", po_number="RTN"),
        charge(feed="sto_activity", match="Match", po_number="1"),
    ])
    out = [(r.sto_expense, r.return_trl, r.sto_trl) for r in L.classify_sto_activity(feed).collect()]
    assert sorted(out, key=str) == sorted([(None, 0, 0), ("Return Trailer", 1, 1), (None, 0, 0)], key=str)


def test_linehaul_rules(spark):
    feed = table(spark, "charge_feed", [
        charge(feed="lh_invoice", po_number=None),
        charge(feed="lh_invoice", po_number="Overflow 1", pro_number="BD1"),
        charge(feed="lh_invoice", po_number="1", bol="LH1 Cancelled"),
        charge(feed="lh_invoice", po_number="2", ship_year=2024),
        charge(feed="lh_invoice", bu="OTHER"),
        charge(feed="lh_activity", invoice_match="No Match", po_number="RTN"),
        charge(feed="lh_activity", invoice_match="Match", po_number="3"),
    ])
    inv = [(r.po_number, r.lh_expense, r.contract_trl, r.overflow_trl, r.lh_trl, r.mode_group)
           for r in L.classify_lh_invoices(feed).collect()]
    assert sorted(inv, key=str) == sorted([
        (None, None, 0, 0, 0, None), ("Overflow 1", "Overflow", 0, 0, 1, "LH"),
        ("1", None, 0, 0, 0, None), ("2", "Contract", 0, 0, 1, "LH"),
    ], key=str)
    act = [(r.po_number, r.lh_expense, r.return_trl, r.lh_trl) for r in L.classify_lh_activity(feed).collect()]
    assert sorted(act, key=str) == sorted([("RTN", "Return", 1, 1), ("3", None, 0, 0)], key=str)


def test_shipment_weeks_merge_equal_tuples_and_cancelled_bols_keep_spend(spark):
    calendar = table(spark, "fiscal_days", [
        {"date_date": None, "fiscal_yr_id": 2025, "fiscal_half": 1, "fiscal_quarter": 1, "fiscal_qtr_id": 20251,
         "fiscal_per_id": 202502, "fiscal_period": 2, "fiscal_week": 5, "fiscal_week_id": 202505, "align_prd": "P2"},
    ])
    feed = table(spark, "charge_feed", [
        charge(feed="lh_invoice", bol="LH1", invoice_number="A"),
        charge(feed="lh_invoice", bol="LH1", invoice_number="B"),
        charge(bol="X-CANCEL"),
    ])
    charges = L.classified_charges(feed, table(spark, "sites", SITES))
    weeks = W.shipment_weeks(charges, calendar)
    assert weeks.count() == 2
    spend = W.lane_week_spend(weeks).collect()
    by_lane = {r.ship_lane: r for r in spend}
    assert by_lane["12-L77"].lh_trailers == 1 and by_lane["12-L77"].total_spend == Decimal("100.00")
    assert by_lane["12-AB01"].sto_trailers == 0 and by_lane["12-AB01"].sto_spend == Decimal("100.00")


def test_feed_checks_count_repeats_and_quarantine_each_failed_check(spark):
    feed = table(spark, "charge_feed", [
        charge(), charge(), charge(bol=None, amount=None), charge(bol="x-cancel", dest_name="NOWHERE"), charge(feed="clean"),
    ])
    quarantine = L.charge_feed_quarantine(L.charge_feed_failures(feed, table(spark, "sites", SITES)))
    clean, row = L.charge_feed_checks(feed, quarantine).orderBy("feed").collect()
    assert tuple(clean) == ("clean", 1, 0, 0, 0, 0, 0, 0)
    assert (row.rows, row.repeat_rows, row.null_amount, row.null_bol, row.cancelled, row.unmatched_origin,
            row.unmatched_dest) == (4, 1, 1, 1, 1, 0, 1)
    checks = sorted(r.failed_check for r in quarantine.collect())
    assert checks == ["cancelled", "null_amount", "null_bol", "repeat", "unmatched_dest"]


def test_unresolved_facilities_get_the_site_spelled_most_alike(spark):
    sites = [{"c1": name, "zip_5": code} for name, code in (("Dock A", "111"), ("Dock A", "111"), ("Dock B", "111"), ("Other", "222"))]
    ends = [
        ("Dock A", "111-9", "dockb", "111-0", "5.00"),  # the origin is known
        ("dockb", "111", "dockb", "111", "7.00"),  # both ends are one facility
        ("dock c", "111", None, "222", None),  # a tie, and a name that is missing
        ("Dock A", "333", "Dock A", None, "1.00"),
    ]
    feed = [dict(zip(("origin_name", "origin_zip", "dest_name", "dest_zip"), row), amount=row[4] and Decimal(row[4])) for row in ends]
    found = L.unresolved_facilities(table(spark, "charge_feed", feed), table(spark, "sites", sites)).collect()
    assert {tuple(r) for r in found} == {
        ("dockb", "111", 2, Decimal("12.00"), "Dock B", 0),
        ("dock c", "111", 1, None, "Dock A", 1),
        (None, "222", 1, None, "Other", 5),
        ("Dock A", "333", 1, Decimal("1.00"), None, None),
        ("Dock A", None, 1, Decimal("1.00"), None, None),
    }


def test_sto_edi_rules_with_their_exceptions(spark):
    cases = [
        # ship_year, account, carrier code, PRO number, mode, business -> class and its trailer flag
        ((2025, "Transfer", "ABCD", None, "LTL", "HDS"), ("HDS TRANSFER", 1, 0, 0)),
        ((2025, "Transfer", "xbdx", "1", "LTL", "HDP"), ("HDP TRANSFER", 0, 0, 0)),
        ((2025, "Transfer", None, "1", "LTL", "HDP"), ("HDP TRANSFER", 0, 0, 0)),
        ((2025, "Transfer", "ABCD", "1", "Small Package", "HDS"), (None, 0, 0, 0)),
        ((2025, "Transfer", "ABCD", "1", None, "HDS"), (None, 0, 0, 0)),
        ((2025, "Transfer", "ABCD", "1", "LTL", "Other"), (None, 0, 0, 0)),
        ((2025, "Shuttle", "CCGY", "BD1", "LTL", None), ("Yard/ Shuttle Moves", 0, 0, 1)),
        ((2025, "Shuttle", "NRLG", "1", "LTL", "HDS"), (None, 0, 0, 0)),
        ((2025, "Shuttle", None, "1", "LTL", "HDS"), (None, 0, 0, 0)),
        ((2024, "Transfer", "ABCD", "1", "LTL", "HDP"), ("HDP TRANSFER", 0, 1, 0)),
        ((2024, "Transfer", "ABCD", "bd1", "LTL", "HDP"), ("HDP TRANSFER", 0, 0, 0)),
        ((2024, "Transfer", "ABCD", None, "LTL", "HDS"), ("HDS TRANSFER", 0, 0, 0)),
        ((2024, "Shuttle", "ABCD", "BD1", "LTL", "HDS"), ("Yard/ Shuttle Moves", 0, 0, 0)),
        ((2024, "Shuttle", "CCGY", "1", "LTL", "HDS"), None),
        ((2024, "Other", "ABCD", "1", "LTL", "HDS"), None),
        ((2023, "Transfer", "ABCD", "1", "LTL", "HDS"), None),
    ]
    names = ("ship_year", "gl_account_match", "invoice_scac", "pro_number", "carrier_mode", "bu")
    feed = [charge(feed="sto_edi", bol=str(i), **dict(zip(names, row))) for i, (row, _) in enumerate(cases)]
    found = {int(r.bol): r for r in L.classify_sto_edi(table(spark, "charge_feed", feed)).collect()}
    assert {i: (r.sto_expense, r.hds_transfer_trl, r.hdp_transfer_trl, r.yard_shuttle_moves_trl) for i, r in found.items()} == {
        i: expected for i, (_, expected) in enumerate(cases) if expected
    }
    assert all((r.return_trl, r.sto_trl, r.mode_group) == ((0, 1, "STO") if r.sto_expense else (0, 0, None)) for r in found.values())
