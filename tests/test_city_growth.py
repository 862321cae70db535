"""Growth per city against plain Python over the tables."""

from __future__ import annotations

from collections import defaultdict

from walletscope.plans.trends import city_category_growth
from walletscope.session import read_table
from walletscope.sources.reports import current_reports


def test_city_category_growth(spark, tables_small):
    months = defaultdict(lambda: defaultdict(int))
    for r in current_reports(read_table(spark, tables_small, "category_reports")).collect():
        months[r.city, r.category][r.report_month] += r.txn_count or 0
    growth = {}
    for key, counts in months.items():
        points = [counts[m] for m in sorted(counts)]
        old = sum(points[-6:-3]) / 3
        growth[key] = round((sum(points[-3:]) / 3 - old) / old * 100, 1) if len(points) >= 6 and old > 0 else 0.0
    rows = city_category_growth(spark, tables_small).collect()
    assert len(rows) == len(growth)
    assert all(abs(r.growth_pct - growth[r.city, r.category]) < 0.11 for r in rows)
    for category in {r.category for r in rows}:
        ranked = sorted((r for r in rows if r.category == category), key=lambda r: (-r.growth_pct, r.city))
        assert [r.rank_no for r in ranked] == list(range(1, len(ranked) + 1))
