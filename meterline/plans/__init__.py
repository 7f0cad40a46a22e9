"""Warehouse models and analyses, DataFrames in and DataFrames out.

The exceptions write tables by design: ``warehouse`` runs ordered builds
that materialise each model, ``incremental`` merges batches into a keyed
table, and ``rides.ingest_rides`` appends to the rides table.
"""
