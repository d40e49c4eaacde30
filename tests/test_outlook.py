"""Expected losses and renewals, on histories made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tooltally.operators import outlook, renewals
from tooltally.plans import common, ledger

LOAN = "member_id string, item_id bigint, checked_out timestamp_ntz, checked_in timestamp_ntz"
COST = "item_id bigint, estimated_cost decimal(18,2)"
LOG = "member_id string, ts timestamp_ntz, membership_type string, expires timestamp_ntz, source_file string, line_no bigint"
DAY = dt.timedelta(days=1)


def test_loss_chances_follow_what_came_back(spark):
    start, now = dt.datetime(2022, 1, 1), dt.datetime(2024, 1, 1)
    loans = [("a", 1, start, start + 7 * DAY), ("b", 2, start, start + 7 * DAY), ("c", 3, start, None),
             ("d", 4, now - 3 * DAY, None), ("e", 5, now - 10 * DAY, now + DAY), ("f", 6, start, start - DAY)]
    out = outlook.loss_outlook(spark.createDataFrame(loans, LOAN), spark.createDataFrame([(3, Decimal(50)), (4, Decimal(90)), (4, None)], COST), now)
    rows = {r.member_id: r for r in out.collect()}
    assert set(rows) == {"c", "d", "e"}
    assert (rows["c"].days_out, rows["c"].loss_chance, rows["c"].expected_loss) == (730, 1.0, 50.0)
    # Four loans lasted a week, and two of them came back then.
    assert rows["d"].days_out == 3 and rows["d"].loss_chance == pytest.approx(0.5) and rows["d"].expected_loss == pytest.approx(45)
    assert rows["e"].days_out == 10 and rows["e"].loss_chance == pytest.approx(1) and rows["e"].expected_loss is None
    assert outlook.loss_outlook(spark.createDataFrame([], LOAN), spark.createDataFrame([], COST), now).collect() == []


def _history(renewing: str, lapsing: str, members: int):
    """Yearly members of two types, of which one always renews and the other never does."""
    rows = []
    for i in range(members):
        for year in (2020, 2021, 2022):
            kind = (renewing, lapsing)[i % 2]
            who = f"{kind}{i}" if kind == renewing else f"{kind}{i}-{year}"
            ts = dt.datetime(year, 3, 1) + (i % 90) * DAY
            rows.append((who, ts, kind, ts + 364 * DAY, f"transactions-{year}.csv", i))
    return rows


def test_renewal_chances_learn_from_earlier_members(spark):
    log = spark.createDataFrame(_history("Flexible", "regular", 80), LOG)
    rows = outlook.renewal_forecast(log, "2023-01-01 00:00").collect()
    assert len(rows) == 80 and all(0 <= r.chance <= 1 for r in rows)
    chance = {kind: [r.chance for r in rows if r.membership_type == kind] for kind in ("Flexible", "regular")}
    assert min(chance["Flexible"]) >= 0.5 > max(chance["regular"])
    first = spark.createDataFrame([("m", dt.datetime(2022, 5, 1), "regular", dt.datetime(2023, 4, 30), "transactions-2022.csv", 1)], LOG)
    assert [(r.chance, r.renewed) for r in outlook.renewal_forecast(first, "2023-01-01 00:00").collect()] == [(0.5, False)]
    assert outlook.renewal_forecast(spark.createDataFrame([], LOG), "2023-01-01 00:00").collect() == []


def test_renewal_forecast_is_calibrated_and_blind_to_the_future(spark, sf_dir):
    cutoff = "2023-01-01 00:00"
    rows = {r.member_id: r for r in ledger.renewal_forecast(spark, sf_dir, cutoff).collect()}
    past = common.typed_ledger(spark, sf_dir).filter(f"ts < '{cutoff}'")
    blind = {r.member_id: r for r in outlook.renewal_forecast(renewals.renewal_log(past), cutoff).collect()}
    assert {m: r.chance for m, r in rows.items()} == pytest.approx({m: r.chance for m, r in blind.items()}, abs=1e-12)
    earlier = ledger.renewal_forecast(spark, sf_dir, "2021-01-04 00:00").collect()
    share = sum(r.renewed for r in earlier) / len(earlier)
    error = lambda chance: sum((chance(r) - r.renewed) ** 2 for r in rows.values()) / len(rows)
    assert len(rows) >= 100 and error(lambda r: r.chance) <= 1.05 * error(lambda r: share)
