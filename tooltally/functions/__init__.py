"""Column expressions shared by the operators."""

from tooltally.functions import parsing, stats, timefns

__all__ = ["parsing", "stats", "timefns"]
