"""Column expressions shared by every job. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from crease.functions.keys import surrogate_key
from crease.functions.dates import iso_date, date_key
from crease.functions.numbers import ratio_half_up, overs_notation
from crease.functions.cricket import (
    NON_BOWLER_DISMISSALS, is_legal_ball, is_bowler_wicket, innings_phase,
)

__all__ = [
    "surrogate_key", "iso_date", "date_key", "ratio_half_up", "overs_notation",
    "NON_BOWLER_DISMISSALS", "is_legal_ball", "is_bowler_wicket", "innings_phase",
]
