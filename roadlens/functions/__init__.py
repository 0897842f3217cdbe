"""Column expressions: predicates over crash-feed labels and UTC calendar parts."""

from roadlens.functions import calendar, predicates

__all__ = ["calendar", "predicates"]
