"""Cleaning, enrichment, request features, learnt values and fold scores against reference SQL."""

from __future__ import annotations

import pytest
from compare import check_against_sql, sf_dir

from shelfcast.plans import baselines as B
from shelfcast.plans import history as H
from shelfcast.plans import modeling as M

CASES = [
    (H.clean_sales_history, H.CLEAN_SALES_HISTORY_SQL),
    (H.cleaning_rule_audit, H.CLEANING_RULE_AUDIT_SQL),
    (H.enrich_history_with_stores, H.ENRICH_HISTORY_WITH_STORES_SQL),
    (H.build_forecast_features, H.BUILD_FORECAST_FEATURES_SQL),
    (M.fit_imputation_values, M.FIT_IMPUTATION_VALUES_SQL),
    (M.fit_alternative_imputation_values, M.FIT_ALTERNATIVE_IMPUTATION_VALUES_SQL),
    (M.fit_category_encodings, M.FIT_CATEGORY_ENCODINGS_SQL),
    (B.naive_fold_scores, B.NAIVE_FOLD_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    d = sf_dir(folder)
    check_against_sql(job(spark, d), d, sql, rel=1e-9, abs_tol=1e-6)


def test_category_positions_are_contiguous(spark, odd_dir):
    out = M.fit_category_encodings(spark, odd_dir).toPandas()
    for _, part in out.groupby("column_name"):
        assert sorted(part["position"]) == list(range(len(part)))
        assert list(part.sort_values("position")["category"]) == sorted(part["category"])
    assert set(out[out.encoding == "one_hot"].column_name) == {"PromoInterval", "StateHoliday"}


def test_approx_medians_within_rank_error(spark, mid_dir):
    import bisect

    from compare import run_reference_sql

    out = M.approx_median_fill_values(spark, mid_dir).toPandas().set_index("column_name")
    t = run_reference_sql(mid_dir, H.FEATURES_SQL + "SELECT * FROM s WHERE split = 'train'")
    for c in ["CompetitionDistance", "Promo2SinceWeek", "Promo2SinceYear", "PromoOpen"]:
        vals = sorted(float(v) for v in t[c].dropna())
        n = len(vals)
        assert out.loc[c, "n"] == n
        v = out.loc[c, "approx_median"]
        lo, hi = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
        assert lo <= hi, f"{c}: {v} is not a training value"
        target = (n + 1) / 2
        assert abs(min(max(target, lo), hi) - target) <= 0.01 * n + 1
