"""Clients followed through renames, against plain Python over the same rows."""

import os
from collections import defaultdict

import pytest

from sheetwise.plans import clients
from sheetwise.sources.tables import Tables


def _key(v):
    return None if v is None else v.strip(" ").lower()


def _clients(rows):
    """Client name by DeliveryId, comparing all pairs of rows."""
    group = {r.DeliveryId: r.DeliveryId for r in rows}
    for a in rows:
        for b in rows:
            names, place = (_key(a.ClientName), _key(b.ClientName)), (_key(a.DeliveryAddress), _key(a.DeliveryPostcode))
            if None in names:
                continue
            renamed = (None not in place and place == (_key(b.DeliveryAddress), _key(b.DeliveryPostcode))
                       and names[0] != names[1] and a.ValidTo is not None and a.ValidTo == b.ValidFrom)
            if (names[0] == names[1] or renamed) and group[a.DeliveryId] != group[b.DeliveryId]:
                old, new = group[b.DeliveryId], group[a.DeliveryId]
                group = {k: new if v == old else v for k, v in group.items()}
    last = {}
    for r in sorted(rows, key=lambda r: (r.ValidFrom is not None, r.ValidFrom and r.ValidFrom.toordinal(), r.DeliveryId)):
        last[group[r.DeliveryId]] = _key(r.ClientName)
    return {i: (g, last[g]) for i, g in group.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_revenue_and_retention_follow_renames(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    t = Tables(spark, folder)
    own = _clients(t.prior_delivery.collect())
    paid = defaultdict(list)
    for r in t.prior_payment.collect():
        paid[r.PaymentId].append(r.PaymentDate)
    months = defaultdict(list)
    for r in t.prior_fact.collect():
        for day in paid[r.PaymentId] if r.DeliveryId in own and r.PaymentId is not None else []:
            months[own[r.DeliveryId], day and day.replace(day=1)].append(r.TotalPrice)
    expected = {}
    for (client, month), prices in months.items():
        before = [p for (c, m), own_prices in months.items() for p in own_prices
                  if c == client and (m is None or month is not None and m <= month)]
        expected[client[1], month] = (len(prices), sum(p for p in prices if p is not None),
                                      sum(p for p in before if p is not None))
    got = {(r.client_key, r.month): (r.orders, r.revenue or 0, r.running_revenue or 0)
           for r in clients.client_revenue_history(spark, folder).collect()}
    assert got == expected

    first = {}
    for client, month in months:
        if month is not None:
            first[client] = min(month, first.get(client, month))
    active = defaultdict(int)
    for client, month in months:
        if month is not None:
            start = first[client]
            active[start, 12 * (month.year - start.year) + month.month - start.month] += 1
    cohorts = {(r.cohort_month, r.months_since): (r.cohort_clients, r.active_clients, r.retention)
               for r in clients.client_retention(spark, folder).collect()}
    assert cohorts == {k: (active[k[0], 0], n, n / active[k[0], 0]) for k, n in active.items()}
