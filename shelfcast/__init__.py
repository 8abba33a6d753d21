"""Spark-native profiling and forecasting of store-day sales panels.

The package turns a raw feed of daily store reports into a curated sales
history, profiles it, builds lag and rolling features per store, splits it
chronologically, trains tree regressors with MLlib and scores forecast
requests, in batch or as a stream. Every job is a lazy DataFrame plan; only
small results (fill values, vocabularies, scores, models) reach the driver.
"""

__all__ = ["config", "functions", "operators", "sources", "plans", "models", "streaming"]
