"""Preferences, rule effects and the yearly backtest, recomputed with NumPy from the rows."""

from __future__ import annotations

import numpy as np
import pytest

from compare import duck
from duet import schema
from duet.plans import cleaning_jobs, evaluation_jobs, model_jobs, participant_jobs


def _refit(train, test):
    """R2 and MSE on ``test`` of least squares on ``train``; arrays end with the label and have no gaps."""
    x, y = train[:, :-1], train[:, -1]
    scale = np.where(x.std(0) > 0, x.std(0), 1)
    w = np.linalg.lstsq((x - x.mean(0)) / scale, y - y.mean(), rcond=1e-10)[0]
    error = test[:, -1] - (y.mean() + ((test[:, :-1] - x.mean(0)) / scale) @ w)
    mse = float(np.mean(error ** 2))
    return 1 - mse / test[:, -1].var(), mse


def test_preference_check(spark, sf001):
    got = {(r.gender, r.attribute): r for r in evaluation_jobs.preference_check(spark, sf001).collect()}
    assert len(got) == 12
    firsts = {r.iid: r for r in participant_jobs.first_non_null(spark, sf001).collect()}
    raw = duck(sf001).execute("SELECT iid, attr, amb, fun, intel, shar, sinc, decision FROM speed_dates").fetchall()
    for gender in ("Male", "Female"):
        own = {i for i, r in firsts.items() if r.gender is (gender == "Male")}
        cards = np.array([r[1:] for r in raw if r[0] in own and None not in r and not np.isnan(r[1:]).any()], float)
        design = np.column_stack([cards[:, :6], np.ones(len(cards))])
        effects = np.linalg.lstsq(design, cards[:, 6], rcond=None)[0][:6] * cards[:, :6].std(0)
        points = np.array([p for i in own if None not in (p := [firsts[i][c] for c in schema.family_columns("looking")]) and sum(p) > 0])
        stated = (points / points.sum(1, keepdims=True)).mean(0)
        for i, a in enumerate(schema.ATTRIBUTES):
            r = got[gender, a]
            assert (r.n_scorecards, r.n_raters) == (len(cards), len(points))
            assert (r.effect, r.stated_share) == (pytest.approx(effects[i], abs=1e-9), pytest.approx(stated[i]))
            assert r.effect_rank == 1 + sum(e > effects[i] for e in effects) and r.stated_rank == 1 + sum(s > stated[i] for s in stated)


def test_yearly_backtest(spark, sf001):
    got = {r.test_year: r for r in evaluation_jobs.yearly_backtest(spark, sf001).collect()}
    years = dict(duck(sf001).execute("SELECT iid, year(min(submitted_at)) FROM speed_dates GROUP BY iid").fetchall())
    rows = cleaning_jobs.apply_policy(spark, sf001).where("gender is not null").collect()
    assert len(rows) == cleaning_jobs.apply_policy(spark, sf001).count()  # so no value has to be filled here
    year = np.array([years[r.iid] for r in rows])
    values = np.array([[*r[2:], r[1]] for r in rows], float)
    assert sorted(got) == sorted(set(year))[1:]
    for y, r in got.items():
        assert (r.n_train, r.n_test) == ((year < y).sum(), (year == y).sum())
        if r.n_train > 40:  # with fewer rows than features, solvers differ in what they call singular
            assert (r.r2, r.mse) == pytest.approx(_refit(values[year < y], values[year == y]), rel=1e-6)


def test_rule_effects(spark, sf001):
    got = {r.feature: r for r in evaluation_jobs.rule_effect_report(spark, sf001).collect()}
    mean = model_jobs.cross_validate(spark, sf001).where("repeat is null").first().score
    rules = {r[0]: r[1:] for r in duck(sf001).execute("SELECT feature, data_type, missing_handling, outlier_min, outlier_max FROM dating_policy").fetchall()}
    people = participant_jobs.entity_summary(spark, sf001).collect()

    def passes(person, lifted):
        for c, (kind, handling, low, high) in rules.items():
            if c == lifted or kind == "Drop Feature" or c not in person:
                continue
            v = person[c]
            if v is None and (handling == "Drop" or kind == "Numeric"):
                return False
            if kind == "Numeric" and not (low is None or v >= low) or kind == "Numeric" and not (high is None or v <= high):
                return False
        return True

    people = [p.asDict() for p in people]
    for feature, r in got.items():
        assert r.rows_after == sum(passes(p, feature) for p in people) == got["none"].rows_after + r.rows_gained
        assert r.rows_gained or r.score == pytest.approx(mean)
    assert "match_rate" not in got and "age" in got and any(r.rows_gained for r in got.values())
