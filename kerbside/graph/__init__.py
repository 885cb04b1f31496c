"""Analyse trips as a directed multigraph using only DataFrame joins and aggregations."""
