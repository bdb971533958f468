"""Reusable DataFrame operators: relational helpers, statistics, metrics, linear algebra,
features, text, clustering, recommendation, pattern mining and concurrent fitting."""
