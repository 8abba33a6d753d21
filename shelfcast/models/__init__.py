"""Preprocessing recipes, tree regressors and the time-ordered search (MLlib)."""
