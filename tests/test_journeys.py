"""Owed money, trains and travellers against plain Python on the landed tables and on odd built rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest

from railmart import jobs
from railmart.plans import estimates, ingest, journeys


def plain_ends(sales, refunds):
    """(sale, travel day, refund day or None) for each sale."""
    by_ticket = defaultdict(list)
    for r in refunds:
        by_ticket[r.order_no, r.ticket_no, r.purchase_date].append(r.refund_date)
    for s in sales:
        travel = s.departure_date if s.departure_date and s.departure_date >= s.purchase_date else s.purchase_date
        days = [d for d in by_ticket[s.order_no, s.ticket_no, s.purchase_date] if s.purchase_date <= d <= travel]
        yield s, travel, min(days, default=None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_statement_and_trains(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    sales, refunds = (df.collect() for df in jobs._sales_and_refunds(spark, folder))
    moves, tickets, amounts = defaultdict(lambda: [D(0)] * 3), Counter(), Counter()
    for s, travel, refund in plain_ends(sales, refunds):
        for day, kind in ((s.purchase_date, 0), (refund or travel, 2 if refund else 1)):
            moves[day.replace(day=1)] = [x + s.after_tax_price * (k == kind) for k, x in enumerate(moves[day.replace(day=1)])]
        if not refund:
            key = (s.train_no, travel, s.origin, s.destination, s.seat_class)
            tickets[key] += 1
            amounts[key] += s.after_tax_price
    expected, balance = [], D(0)
    for month in sorted(moves):
        sold, travelled, cancelled = moves[month]
        expected.append((month, balance, sold, travelled, cancelled, balance + sold - travelled - cancelled))
        balance = expected[-1][-1]
    assert sorted(map(tuple, jobs.deferred_revenue_statement(spark, folder).collect())) == expected
    assert balance == 0
    reported = {tuple(r[k] for k in journeys.TRAIN): r for r in ingest.current_occupancy(spark, folder).collect()}
    found = {tuple(r)[:5]: tuple(r)[5:] for r in jobs.match_tickets_to_occupancy(spark, folder).collect()}
    assert found == {k: (reported[k].sum_passengers if k in reported else None, reported[k].total_fare if k in reported else None, tickets[k],
                         D(amounts[k]), reported[k].sum_passengers - tickets[k] if k in reported else None) for k in {*reported, *tickets}}


def test_refunds_outside_the_journey_do_not_count(spark):
    def day(n):
        return dt.date(2026, 1, n)
    # made-up tickets: refunded before purchase, on the travel day, after it, twice, and without a departure date
    sales = spark.createDataFrame([("O", str(k), day(5), d, D(10)) for k, d in enumerate([day(9), day(9), day(9), day(9), None, day(2)])],
                                  "order_no string, ticket_no string, purchase_date date, departure_date date, after_tax_price decimal(12,2)")
    refunds = spark.createDataFrame([("O", str(k), day(5), day(n)) for k, n in [(0, 4), (1, 9), (2, 10), (3, 8), (3, 6), (3, 1), (4, 6), (5, 5)]],
                                    "order_no string, ticket_no string, purchase_date date, refund_date date")
    found = {r.ticket_no: r.refund_day for r in journeys.ticket_ends(sales, refunds).collect()}
    assert found == {"0": None, "1": day(9), "2": None, "3": day(6), "4": None, "5": day(5)}


def test_travellers_by_period(spark, medium, tmp_path):
    sales = ingest.current_sales(spark, medium, ("purchase_month", "nik_passport_no"))
    exact = defaultdict(lambda: [0, set(), set()])
    for s in sales.collect():
        year, month = s.purchase_month.split("-")
        for period in (("month", s.purchase_month), ("quarter", f"{year}-Q{(int(month) + 2) // 3}"), ("year", year), ("all", "all")):
            exact[period][0] += 1
            exact[period][1].add(s.order_no)
            exact[period][2] |= {s.nik_passport_no} - {""}
    found = {(r.period_type, r.period): tuple(r)[2:] for r in jobs.unique_travellers(spark, medium).collect()}
    assert found.keys() == exact.keys()
    for period, (tickets, orders, travellers) in exact.items():
        assert found[period][0] == tickets
        for estimate, real in zip(found[period][1:], (orders, travellers), strict=True):
            assert abs(estimate - len(real)) <= max(2, 0.05 * len(real))
    path = str(tmp_path / "months")
    estimates.summarise_months(sales, path)
    estimates.summarise_months(sales.where("purchase_month = '2026-03'"), path)
    assert {tuple(r) for r in estimates.travellers_by_period(spark, path).collect()} == {(*k, *v) for k, v in found.items()}
