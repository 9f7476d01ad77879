"""The report jobs write every analysis of their set as its own table."""

from __future__ import annotations

import pytest

from orderlens.plans import  reports


def test_adhoc_report_writes_each_analysis(spark, data_root, tmp_path):
    root = str(data_root / "sf0.001")
    index = {r.analysis: r.rows for r in
             reports.write_report(spark, root, str(tmp_path), reports.ADHOC).collect()}
    assert set(index) == set(reports.ADHOC)
    for name, analysis in reports.ADHOC.items():
        assert index[name] == analysis(spark, root).count()
    assert len(reports.EDA) == 19 and len(reports.ADHOC) == 12


def test_registered_report_writes_its_tables(spark, data_root):
    root = str(data_root / "sf0.001")
    index = {r.analysis: r.rows for r in reports.eda_report(spark, root).collect()}
    assert set(index) == set(reports.EDA) and index["sales_by_year"] == 5
