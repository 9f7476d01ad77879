"""Per-region delivery targets change only the regions they name."""

from __future__ import annotations

from orderlens.plans import regions


def test_a_region_target_changes_only_that_region(spark, sf):
    base = {(r.order_month_start, r.region): r for r in
            regions.delivery_sla_breaches(spark, sf).collect()}
    relaxed = {(r.order_month_start, r.region): r for r in
               regions.delivery_sla_breaches(spark, sf, targets={"NA": 10_000}).collect()}
    assert base.keys() == relaxed.keys()
    assert any(region == "NA" for _, region in base)
    for key, row in relaxed.items():
        if key[1] == "NA":
            assert row.late == 0 and row.late_pct == 0.0
            assert row.delivered == base[key].delivered
        else:
            assert row == base[key]
