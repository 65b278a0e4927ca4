"""Golden figures: a past equity report's ten holdings under both conventions."""

from __future__ import annotations

import pytest

from returnlens import schemas
from returnlens.plans.equity import equity_report, portfolio_summary

# Baseline and latest prices of the ten holdings of a past daily report
# (baseline dated 2024-01-29, latest 2024-02-09).
HOLDINGS = [
    (4136.3, 3685.0),
    (4910.0, 4838.5),
    (6227.5, 5700.0),
    (4400.0, 5450.0),
    (8107.5, 7780.0),
    (15810.5, 14083.0),
    (13650.0, 13650.0),
    (24589.0, 26700.0),
    (4331.0, 4253.5),
    (21981.75, 20600.0),
]


@pytest.fixture
def frames(spark):
    baseline = spark.createDataFrame(
        [(f"Issuer {i:02d}", "2024-01-29", base, f"E{i:02d}") for i, (base, _) in enumerate(HOLDINGS, 1)],
        schemas.EQUITY_BASELINE,
    )
    snapshot = spark.createDataFrame(
        [(f"Issuer {i:02d}", "2024-02-09", latest, f"E{i:02d}") for i, (_, latest) in enumerate(HOLDINGS, 1)],
        "description string, max_date string, last_value double, name string",
    ).selectExpr("description", "CAST(max_date AS DATE) AS max_date", "last_value", "name")
    return baseline, snapshot


@pytest.mark.parametrize(
    "convention, total, mean, gain",
    [("legacy_equity", 20.812269, 2.081227, 20812.27), ("standard", -11.429721, -1.142972, -11429.72)],
)
def test_ten_holdings(frames, convention, total, mean, gain):
    baseline, snapshot = frames
    report = equity_report(snapshot, baseline, convention)
    assert report.count() == 10
    assert {r["formatted_date"] for r in report.collect()} == {"20240209"}
    summary = portfolio_summary(report).first()
    assert summary["holdings"] == 10
    assert summary["total_return_pct"] == pytest.approx(total, abs=1e-6)
    assert summary["mean_return_pct"] == pytest.approx(mean, abs=1e-6)
    assert round(summary["gain"], 2) == pytest.approx(gain, abs=0.01)


def test_single_holding_figures(frames):
    baseline, snapshot = frames
    rows = {r["name"]: r["return_pct"] for r in equity_report(snapshot, baseline, "legacy_equity").collect()}
    assert rows["E01"] == pytest.approx(12.246947, abs=1e-6)
    assert rows["E04"] == pytest.approx(-19.266055, abs=1e-6)
    assert rows["E07"] == 0.0
    standard = {r["name"]: r["return_pct"] for r in equity_report(snapshot, baseline).collect()}
    assert standard["E08"] == pytest.approx(8.585140, abs=1e-6)
