"""The ledger build on small hand-made cases: merger chains, placeholders, the winner choice."""

from __future__ import annotations

from decimal import Decimal

from ledgerline.operators import ledger as L


def test_merger_chains_follow_and_detect_cycles(spark):
    rules = spark.createDataFrame(
        [(2022, "ys", "ym"), (2022, "ym", "ychr"), (2022, "ych", "yr"), (2022, "ych", "yr"),
         (2023, "a", "b"), (2023, "b", "a"), (2023, "c", "c"), (2023, "d", "a")],
        "year int, from_site string, to_site string")
    got = {(r.year, r.from_site): (r.final_site, r.hops)
           for r in L.resolve_merger_chains(rules).collect()}
    assert got == {(2022, "ys"): ("ychr", 2), (2022, "ym"): ("ychr", 1),
                   (2022, "ych"): ("yr", 1), (2023, "a"): (None, None),
                   (2023, "b"): (None, None), (2023, "c"): (None, None),
                   (2023, "d"): (None, None)}


EXTRACT_SCHEMA = ("row_id long, code string, label string, plan string, actual string, "
                  "month_name string, site string, source string, year int, month int")


def test_merged_sites_add_up_and_placeholders_drop(spark):
    rows = [
        (1, "210", "Income", "1", "1", "Январь", "ys", "s", 2022, 1),
        (2, "210", "Income", "2", "2", "Январь", "ym", "s", 2022, 1),
        (3, "210", "Income", "4", "4", "Январь", "ychr", "s", 2022, 1),
        (4, "210", "Income", "1", "1", "Январь", "ys", "s", 2021, 1),
        (5, "220", "Sales", "5", "[---]", "Январь", "ychr", "s", 2022, 1),
        (6, "260", "Service", "н/д", None, "Январь", "ychr", "s", 2022, 1),
        (7, "260", None, "9", "9", "Январь", "ychr", "s", 2022, 1),
        (8, None, "No code", "9", "9", "Январь", "ychr", "s", 2022, 1),
        (9, "270", "B", "1", "1", "Январь", "ychr", "s2", 2022, 1),
        (10, "270", "A", "2", "2", "Январь", "ychr", "s9", 2022, 1),
        (11, "270", "A", "3", "3", "Январь", "ychr", "s1", 2022, 1),
        (12, "270", "A", "3", "3", "Январь", "ychr", "s1", 2022, 1),
    ]
    extract = spark.createDataFrame(rows, EXTRACT_SCHEMA)
    mergers = spark.createDataFrame([(2022, "ys", "ym"), (2022, "ym", "ychr")],
                                    "year int, from_site string, to_site string")
    out = {(r.site, r.year, r.code): (r.label, r.plan, r.actual)
           for r in L.build_ledger(extract, mergers).collect()}
    assert out[("ychr", 2022, "210")] == ("Income", Decimal("7.0000"), Decimal("7.0000"))
    assert out[("ys", 2021, "210")] == ("Income", Decimal("1.0000"), Decimal("1.0000"))
    assert ("ychr", 2022, "220") not in out
    assert out[("ychr", 2022, "260")] == ("Service", Decimal("0.0000"), Decimal("0.0000"))
    assert out[("ychr", 2022, "270")] == ("A", Decimal("6.0000"), Decimal("6.0000"))
    assert len(out) == 4
    dropped = {(r.label, r.source, r.plan) for r in L.discarded_groups(extract, mergers).collect()}
    assert dropped == {("A", "s9", Decimal("2.0000")), ("B", "s2", Decimal("1.0000"))}


def test_long_merger_chains_and_cycles(spark):
    rules = [(2023, f"s{at}", f"s{at + 1}") for at in range(800)]
    rules += [(2022, "a", "b"), (2022, "b", "a"), (2022, "c", "a"), (2022, "d", "e"), (2021, "x", "x")]
    mergers = spark.createDataFrame(rules, "year int, from_site string, to_site string")
    found = {(r.year, r.from_site): (r.final_site, r.hops)
             for r in L.resolve_merger_chains(mergers).collect()}
    assert found == {**{(2023, f"s{at}"): ("s800", 800 - at) for at in range(800)},
                     (2022, "a"): (None, None), (2022, "b"): (None, None), (2022, "c"): (None, None),
                     (2022, "d"): ("e", 1), (2021, "x"): (None, None)}
