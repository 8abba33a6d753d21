"""Command line: run one job over an input folder.

    python -m shelfcast list
    python -m shelfcast run data_quality_report /data/retail --show 20
    python -m shelfcast run store_profile /data/retail --output /data/out/store_profile

Outputs of jobs that persist tables go under ``spark.shelfcast.warehouse`` or
``<spark.checkpoint.dir>/shelfcast``; ``--output`` additionally writes the
returned rows as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from shelfcast.plans import baselines, conditions, curation, drift, feature_files, forest, history, modeling, planning, profiles, quality, scenarios
from shelfcast.streaming import feed, scoring

JOBS = {
    f.__name__: f
    for f in [
        curation.ingest_daily_reports,
        curation.quarantine_invalid_reports,
        curation.upsert_late_reports,
        curation.ingest_stores,
        curation.ingest_forecast_requests,
        history.clean_sales_history,
        history.cleaning_rule_audit,
        history.enrich_history_with_stores,
        history.prepare_training_features,
        history.build_forecast_features,
        history.save_chronological_split,
        history.time_series_fold_bounds,
        history.feature_null_profile,
        baselines.naive_baseline_metrics,
        baselines.naive_holdout_residuals,
        baselines.naive_store_errors,
        baselines.naive_fold_scores,
        modeling.fit_imputation_values,
        modeling.fit_alternative_imputation_values,
        modeling.fit_category_encodings,
        modeling.approx_median_fill_values,
        modeling.encode_feature_vectors,
        modeling.train_tuned_boosted_model,
        modeling.random_search_cv_scores,
        modeling.grid_search_random_forest,
        modeling.train_random_forest_baseline,
        modeling.evaluate_saved_model,
        modeling.predict_holdout_raw,
        modeling.compare_model_to_baselines,
        modeling.score_forecast_requests,
        modeling.preview_forecast_scores,
        modeling.encode_with_alternative_recipe,
        forest.forecast_sales_with_forest,
        forest.evaluate_forest_on_holdout,
        scenarios.forecast_day_by_day,
        scenarios.forecast_promotion_gain,
        scenarios.rank_forecast_inputs,
        scenarios.backtest_six_week_forecast,
        feature_files.score_feature_file_with_forest,
        drift.request_feature_drift,
        drift.explain_sales_slump,
        conditions.holiday_sales_effect,
        conditions.point_in_time_features,
        planning.plan_weekly_sales,
        quality.table_overview,
        quality.duplicate_row_counts,
        quality.data_quality_report,
        quality.correction_audit,
        quality.report_lateness_profile,
        quality.store_series_gaps,
        quality.daily_reporting_coverage,
        quality.store_attribute_checks,
        quality.store_key_audit,
        quality.forecast_request_coverage,
        quality.store_profile,
        quality.approx_distinct_stores_per_day,
        quality.approx_sales_quantiles_by_store_type,
        quality.approx_store_sales_quartiles,
        profiles.describe_numeric_columns,
        profiles.describe_store,
        profiles.sunday_open_stores,
        profiles.always_open_stores,
        profiles.holiday_frequencies,
        profiles.measure_histograms,
        profiles.top_customer_days,
        profiles.first_rows_preview,
        profiles.stores_missing_competition,
        profiles.daily_sales_totals,
        profiles.closed_day_sales_total,
        profiles.promotion_intensity_by_period,
        profiles.missing_data_matrix,
        profiles.weekly_sales_by_segment,
        profiles.promo2_effect_by_store_type,
        profiles.sales_distribution_by_store_type,
        profiles.numeric_correlations,
        profiles.sales_per_customer_outliers,
        profiles.high_sales_per_customer_stores,
        profiles.store_customer_histogram,
        profiles.declining_period_daily_log_sales,
        profiles.high_sales_per_customer_histogram,
        feed.stream_daily_reports,
        feed.stream_daily_sales_totals,
        feed.stream_store_latest_state,
        feed.stream_feed_arrival_counts,
        scoring.stream_forecast_scoring,
    ]
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfcast")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--output", help="also write the result rows as Parquet here")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"shelfcast-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.data_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
