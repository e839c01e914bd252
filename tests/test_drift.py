"""The shift of a feature between two tables, compared with a plain computation."""

from __future__ import annotations

import math
import random

from aerocast import jobs
from aerocast.operators.stats import population_shift


def plain_shift(old: list[float | None], new: list[float | None]) -> tuple[int, int, float | None]:
    old, new = (sorted(v for v in side if v is not None and not math.isnan(v)) for side in (old, new))
    if not old or not new:
        return len(old), len(new), None
    cuts = [next(v for v in old if 10 * sum(w <= v for w in old) >= i * len(old)) for i in range(1, 10)]

    def shares(side):
        bins = [next((i for i, cut in enumerate(cuts) if v <= cut), 9) for v in side]
        return [max(0.0001, bins.count(i) / len(side)) for i in range(10)]

    return len(old), len(new), sum((r - t) * math.log(r / t) for t, r in zip(shares(old), shares(new), strict=True))


def same(row, expected) -> bool:
    psi = row.psi is None if expected[2] is None else row.psi is not None and math.isclose(row.psi, expected[2], abs_tol=1e-9)
    return tuple(row)[1:3] == expected[:2] and psi


def test_shift_equals_plain_computation(spark):
    rng = random.Random(8)
    names = ["even", "ties", "moved", "empty", "one_sided"]

    def rows(n, by):
        return [(rng.random(), float(rng.randrange(3)), rng.gauss(by, 1), None, float(by) if by else None) for _ in range(n)] + [
            (None, math.nan, None, math.nan, None)]

    old, new = rows(203, 0), rows(77, 1)
    schema = ", ".join(f"{n} double" for n in names)
    got = population_shift(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), names).collect()
    found = {r.feature: r for r in got}
    assert len(got) == len(names)
    for i, name in enumerate(names):
        assert same(found[name], plain_shift([r[i] for r in old], [r[i] for r in new])), name


def test_drift_of_the_last_week(spark, small_dir):
    old = jobs.training_table(spark, small_dir).collect()
    local = "date(from_utc_timestamp(hour, 'Europe/Warsaw'))"
    rows = jobs.archive_training_rows(spark, small_dir)
    newest = rows.selectExpr(f"max({local})").first()[0]
    new = rows.where(f"{local} >= date_sub('{newest}', 7)").collect()
    found = jobs.feature_drift(spark, small_dir).collect()
    assert len(found) == 12 and new
    for row in found:
        assert same(row, plain_shift([r[row.feature] for r in old], [r[row.feature] for r in new])), row
