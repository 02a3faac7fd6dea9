"""Reusable DataFrame operators built from Spark's relational primitives."""

from tablecraft.operators.changes import apply_changes, repeated, row_changes, take_delivery
from tablecraft.operators.cleaning import cast_columns, impute_group_mean, impute_mean, null_profile
from tablecraft.operators.graph import (
    bipartite_distances,
    connected_components,
    pagerank,
    shared_group_pairs,
    shortest_hops,
)
from tablecraft.operators.relational import count_by, join_dimension, label_codes, latest_year, top_k
from tablecraft.operators.sessions import session_starts
from tablecraft.operators.sql import run_sql

__all__ = [
    "apply_changes",
    "bipartite_distances",
    "cast_columns",
    "connected_components",
    "count_by",
    "impute_group_mean",
    "impute_mean",
    "join_dimension",
    "label_codes",
    "latest_year",
    "null_profile",
    "pagerank",
    "repeated",
    "row_changes",
    "run_sql",
    "session_starts",
    "shared_group_pairs",
    "shortest_hops",
    "take_delivery",
    "top_k",
]
