"""Client matching against brute force: all name pairs, and union-find clusters."""

import itertools
import os

import pytest

from sheetwise.functions.keys import nk
from sheetwise.plans import matching
from sheetwise.sources.tables import Tables


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i] + [0] * len(b)
        for j, cb in enumerate(b, 1):
            cur[j] = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_names_equal_all_pairs(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    t = Tables(spark, folder)
    names = {r[0] for r in t.rows.select(nk("ClientName"))
             .union(t.prior_delivery.select(nk("ClientName"))).collect()}
    names = sorted(n for n in names if n is not None and len(n) >= 8)
    expected = []
    for a, b in itertools.combinations(names, 2):
        if abs(len(a) - len(b)) <= 2:
            d = _levenshtein(a, b)
            if 1 <= d <= 2:
                expected.append((a, b, d))
    got = sorted(tuple(r) for r in matching.similar_client_names(spark, folder).collect())
    assert got == sorted(expected)


def test_similar_pairs_on_odd_names(spark):
    # Made-up names: a transposition, a deletion, accents and a far pair.
    names = ["alder music", "lader music", "alder musc", "élder music", "alder music trust"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {(r.name_a, r.name_b): r.distance for r in matching.similar_pairs(df).collect()}
    assert got == {(min(a, b), max(a, b)): _levenshtein(a, b)
                   for a, b in itertools.combinations(names, 2)
                   if 1 <= _levenshtein(a, b) <= 2}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clusters_equal_union_find(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = Tables(spark, folder).prior_delivery.collect()
    parent = {r.DeliveryId: r.DeliveryId for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def key(v):
        return None if v is None else v.strip(" ").lower()

    first = {}
    for r in rows:
        for k in (("n", key(r.ClientName)),
                  ("p", key(r.DeliveryAddress), key(r.DeliveryPostcode))):
            if None in k:
                continue
            if k in first:
                a, b = find(first[k]), find(r.DeliveryId)
                parent[max(a, b)] = min(a, b)
            else:
                first[k] = r.DeliveryId
    members = {}
    for i in parent:
        members.setdefault(find(i), []).append(i)
    expected = sorted((i, min(m), len(m)) for m in members.values() for i in m)
    got = sorted(tuple(r) for r in matching.client_identity_clusters(spark, folder).collect())
    assert got == expected


def test_a_long_chain_is_one_component(spark):
    from sheetwise.operators.components import connected_components

    links = spark.range(1, 1000).selectExpr("id * 7 % 1009 AS a", "(id + 1) * 7 % 1009 AS b")
    found = connected_components(links).collect()
    assert len(found) == 1000 and {r.component for r in found} == {min(r.id for r in found)}
