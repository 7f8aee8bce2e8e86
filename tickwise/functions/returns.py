"""Guarded return formulas and small column helpers.

All arithmetic is done in double precision on prices cast from decimal, so the
same formula gives bit-identical results in any IEEE engine.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def trailing_return(price: Column, prev: Column) -> Column:
    """(price - prev) / prev when the previous price is positive, else NULL."""
    p, q = as_double(price), as_double(prev)
    return F.when(q > 0, (p - q) / q)


def forward_return(price: Column, nxt: Column) -> Column:
    """(next - price) / price when the next price is positive and price is not 0.

    The guard sits on the next price, not only on the divisor: a fall to zero
    gives a trailing return of -1 but no forward return, and a negative price
    still divides.
    """
    p, n = as_double(price), as_double(nxt)
    return F.when((n > 0) & (p != 0), (n - p) / p)


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def signal(c: Column) -> Column:
    """Sign of a forecast as -1, 0 or 1; NULL counts as no signal (0)."""
    return F.coalesce(F.signum(c), F.lit(0.0))


def trimmed(c) -> Column:
    """Strip surrounding white space (spaces, tabs, line breaks)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")
