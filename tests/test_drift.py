"""Monthly drift parses the requests once."""

from __future__ import annotations

from gradpath.plans.drift import request_drift_by_month


def test_payloads_are_parsed_once_for_all_comparisons(spark, sf0001, capsys):
    request_drift_by_month(spark, sf0001).explain()
    assert "InMemoryTableScan" in capsys.readouterr().out
