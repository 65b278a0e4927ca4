"""Queries without reference SQL, checked against brute-force Python versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from returnlens.functions.text import normalize_text
from returnlens.plans import approx, issuers
from returnlens.plans.equity import load_quotes
from returnlens.plans.market import close_changes
from tests.conftest import tables_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_set(request):
    return tables_dir(request.param)


@pytest.fixture(scope="module")
def records(spark, table_set):
    rows = load_quotes(spark, table_set, distinct=True).select("name", "description", "date").collect()
    return [tuple(r) for r in rows]


def test_issuer_renames(spark, table_set, records):
    pairs = defaultdict(list)
    for name, desc, date in records:
        if name is not None and desc is not None:
            pairs[(name, normalize_text(desc))].append(date)
    per_name = Counter(name for name, _ in pairs)
    want = sorted(
        (name, norm, min((d for d in dates if d), default=None), max((d for d in dates if d), default=None), len(dates))
        for (name, norm), dates in pairs.items()
        if per_name[name] >= 2
    )
    got = sorted(tuple(r) for r in issuers.issuer_renames(spark, table_set).collect())
    assert got == want


def test_shared_description_tickers(spark, table_set, records):
    names = defaultdict(set)
    for name, desc, _ in records:
        if name is not None and desc is not None:
            names[normalize_text(desc)].add(name)
    want = sorted((norm, sorted(ns), len(ns)) for norm, ns in names.items() if len(ns) >= 2)
    got = sorted((r[0], list(r[1]), r[2]) for r in issuers.shared_description_tickers(spark, table_set).collect())
    assert got == want


def test_issuer_name_variants(spark, table_set, records):
    counts = Counter(desc for _, desc, _ in records if desc is not None)
    variants = defaultdict(set)
    for desc in counts:
        variants[normalize_text(desc)].add(desc)
    want = sorted((norm, v, counts[v]) for norm, vs in variants.items() if len(vs) >= 2 for v in vs)
    got = sorted(tuple(r) for r in issuers.issuer_name_variants(spark, table_set).collect())
    assert got == want


def test_issuer_groups(spark, table_set, records):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for name, desc, _ in records:
        if name is None:
            continue
        find(("n", name))
        if desc is not None:
            union(("n", name), ("d", normalize_text(desc)))
    comps = defaultdict(list)
    for node in list(parent):
        comps[find(node)].append(node)
    want = {}
    for members in comps.values():
        names = sorted(n for kind, n in members if kind == "n")
        descs = sum(1 for kind, _ in members if kind == "d")
        for n in names:
            want[n] = (names[0], len(names), descs)
    got = {r["name"]: (r["group_id"], r["group_size"], r["descriptions"]) for r in issuers.issuer_groups(spark, table_set).collect()}
    assert got == want


def test_approx_distinct_tickers_within_five_percent(spark, table_set, records):
    exact = defaultdict(set)
    for name, _, date in records:
        if date is not None and name is not None:
            exact[date].add(name)
    got = {r["date"]: r["approx_tickers"] for r in approx.approx_distinct_tickers_per_day(spark, table_set).collect()}
    dates = {date for _, _, date in records if date is not None}
    assert set(got) == dates
    for date in dates:
        assert abs(got[date] - len(exact[date])) <= 0.05 * len(exact[date])


def test_approx_percentiles_within_rank_error(spark, table_set):
    changes = defaultdict(list)
    for r in close_changes(spark, table_set).collect():
        if r["change_pct"] is not None:
            changes[r["date"]].append(r["change_pct"])
    got = {r["date"]: r for r in approx.approx_daily_change_percentiles(spark, table_set).collect()}
    assert set(got) == set(changes)
    for date, values in changes.items():
        values.sort()
        n = len(values)
        row = got[date]
        assert row["n"] == n
        slack = math.ceil(0.01 * n)
        for p, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact_rank = max(math.ceil(p * n), 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, f"{col} is not one of the day's changes"
            assert min(abs(r - exact_rank) for r in ranks) <= slack


def test_approx_heavy_tickers(spark, table_set, records):
    counts = Counter(name for name, _, _ in records if name is not None)
    total = sum(counts.values())
    got = {r["name"]: r for r in approx.approx_heavy_tickers(spark, table_set).collect()}
    for name, c in counts.items():
        share = c / total
        if share >= 0.011:
            assert name in got
        if share < 0.009:
            assert name not in got
    for name, row in got.items():
        assert abs(row["approx_records"] - counts[name]) <= 0.001 * total
