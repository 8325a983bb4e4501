"""Reusable DataFrame operators. Each takes DataFrames and returns a lazy DataFrame."""

from crease.operators.dimension import keyed_dimension
from crease.operators.unpivot import unpivot_entities
from crease.operators.calendar import calendar
from crease.operators.lookup import lookup
from crease.operators.checks import check_unique, check_not_null
from crease.operators.components import components_by_shared_value, connected_components
from crease.operators.running import running_totals

__all__ = [
    "keyed_dimension", "unpivot_entities", "calendar", "lookup", "check_unique",
    "check_not_null", "connected_components", "components_by_shared_value", "running_totals",
]
