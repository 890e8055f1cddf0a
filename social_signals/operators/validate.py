"""Constraint checks that quarantine rows instead of failing a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from social_signals.functions.text import blank, utf8_bytes


def reasons(not_null: dict[str, Column], byte_limits: dict[str, tuple[Column, int]],
            not_text: tuple[str, ...] = ()) -> Column:
    """Sorted list of broken rules: 'null:COL' and 'bytes:COL'.

    An empty string counts as null; columns named in ``not_text`` (numbers,
    flags) are only checked for null. A row is valid when the list is empty.
    """
    checks = [F.when(blank(c, name not in not_text), F.lit(f"null:{name}")) for name, c in not_null.items()]
    checks += [F.when(utf8_bytes(c) > limit, F.lit(f"bytes:{name}"))
               for name, (c, limit) in byte_limits.items()]
    return F.array_sort(F.filter(F.array(*checks), lambda r: r.isNotNull()))


def split_valid(df: DataFrame, reason_col: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``; together they are exactly ``df``."""
    ok = F.size(F.col(reason_col)) == 0
    return df.filter(ok), df.filter(~ok)
