"""Scans, spans, lookups, co-scans and bulk writes for keyed tables, built on Spark DataFrames."""

import sys

from pyspark import cloudpickle

from keyloom.keys import Key
from keyloom.operators.aggregates import aggregate_spans
from keyloom.operators.coscan import coscan
from keyloom.operators.deletes import Deletes
from keyloom.operators.dominance import count_greater_before
from keyloom.operators.folds import fold_spans
from keyloom.operators.intervals import (
    Events,
    Intervals,
    lookup_recent,
    overlap_join,
    overlaps_between_rows,
)
from keyloom.operators.lookup import lookup, lookup_as_of, lookup_by_code, narrowed_to
from keyloom.operators.slots import Summary
from keyloom.operators.spans import apply_to_spans, describe_spans, span_pages, spans
from keyloom.operators.table_functions import register_table_function, with_history
from keyloom.operators.upserts import Writes
from keyloom.plans.copying import copy_table
from keyloom.plans.saving import mutate, mutate_at, save, save_to_catalog, save_to_many
from keyloom.session import build_session
from keyloom.sources.catalog import declare_key, scan_catalog
from keyloom.sources.layouts import Layout
from keyloom.sources.names import UnknownName
from keyloom.sources.stored import StoredTable
from keyloom.sources.warehouse import Warehouse
from keyloom.table import KeyedTable

__all__ = [
    "Deletes",
    "Events",
    "Intervals",
    "Key",
    "KeyedTable",
    "Layout",
    "StoredTable",
    "Summary",
    "UnknownName",
    "Warehouse",
    "Writes",
    "aggregate_spans",
    "apply_to_spans",
    "build_session",
    "copy_table",
    "coscan",
    "count_greater_before",
    "declare_key",
    "describe_spans",
    "fold_spans",
    "lookup",
    "lookup_as_of",
    "lookup_by_code",
    "lookup_recent",
    "mutate",
    "mutate_at",
    "narrowed_to",
    "overlap_join",
    "overlaps_between_rows",
    "register_table_function",
    "save",
    "save_to_catalog",
    "save_to_many",
    "scan_catalog",
    "span_pages",
    "spans",
    "with_history",
]

# Pickle the package by value so it ships with each job and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
