"""Fragments of DuckDB SQL shared by the statements that test the operators.

They spell out the same fixed-point arithmetic the Spark operators use:
money with two decimals is summed as whole cents, and rounding is halves
away from zero on the scaled binary value.
"""

from __future__ import annotations


def cents(col: str, places: int = 2) -> str:
    return f"CAST(round({col} * {10**places}) AS BIGINT)"


def exact_sum(col: str, places: int = 2) -> str:
    """Sum of a column with ``places`` decimals, exact; null when all are null."""
    return f"(sum({cents(col, places)}) / {10**places}.0 + 0.0)"


def exact_mean(col: str, places_in: int, places_out: int) -> str:
    """Mean of non-null values with ``places_in`` decimals, rounded half away to ``places_out``."""
    return (
        f"(round(sum({cents(col, places_in)}) * {10**places_out}.0 "
        f"/ (count({col}) * {10**places_in}.0)) / {10**places_out}.0 + 0.0)"
    )


def round_away(expr: str, places: int) -> str:
    """Round half away from zero to ``places`` decimals."""
    return f"(round(({expr}) * {10**places}) / {10**places}.0 + 0.0)"


def month_index(col: str) -> str:
    return f"(year({col}) * 12 + month({col}) - 1)"


def month_label(idx: str) -> str:
    return f"printf('%04d-%02d', CAST(floor({idx} / 12) AS INTEGER), CAST({idx} % 12 + 1 AS INTEGER))"
