"""Warehouse tables that are loaded and kept up to date across runs.

Each function stages its changes in a ``TableStore``, and the caller commits them. A run that stops
before committing has no visible effect, and reprocessing the same input is idempotent.
"""
