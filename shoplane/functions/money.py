"""Prices in cents.

A price is rounded to cents from its shortest decimal form (the shortest
digit string that reads back as the same double), half away from zero.  So
1.005, stored as 1.00499999999999989..., becomes 1.01, the value a person
reading the feed sees, and 0.125 becomes 0.13.

The rounding runs on doubles and integers only:

* If the price equals the double nearest to m/1000 for m = rint(price*1000),
  its shortest form has at most three decimals and is exactly m/1000; the
  cents are m/10 rounded half away from zero, in integer arithmetic.
* Otherwise the shortest form has more than three decimals, so no cents tie
  (a value ending in 5 at the third decimal) lies between it and the stored
  double, and rounding the double's exact decimal expansion gives the same
  cents.

NaN and infinities give null, so sums skip them.  A finite price beyond
DECIMAL(20,2) stops the job, as a sum beyond it does: no money vanishes silently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CENTS_TYPE = T.DecimalType(20, 2)
_WIDE = T.DecimalType(38, 18)
# Prices at or beyond this magnitude do not fit DECIMAL(20,2).
_LIMIT = 1e18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(price: Column | str) -> Column:
    p = _col(price)
    return ~F.isnan(p) & (F.abs(p) != F.lit(float("inf")))


def cents(price: Column | str) -> Column:
    """DECIMAL(20,2) of ``price`` rounded half away from zero from its shortest decimal form."""
    p = _col(price)
    m = F.rint(p * F.lit(1000.0))
    three_decimals = (m / F.lit(1000.0)) == p
    m_abs = F.abs(m).try_cast(T.DecimalType(38, 0))
    tie_cents = F.floor((m_abs + F.lit(5)) / F.lit(10)) * F.signum(m).try_cast(T.DecimalType(38, 0))
    from_thousandths = (tie_cents.try_cast(T.DecimalType(38, 0)) / F.lit(100)).try_cast(CENTS_TYPE)
    from_expansion = F.round(p.try_cast(_WIDE), 2).try_cast(CENTS_TYPE)
    rounded = F.when(three_decimals, from_thousandths).otherwise(from_expansion)
    too_large = F.raise_error(F.concat(F.lit("price does not fit DECIMAL(20,2): "), p.cast("string"))).cast(CENTS_TYPE)
    finite = p.isNotNull() & is_finite(p)
    return F.when(finite & (F.abs(p) < F.lit(_LIMIT)), rounded).when(finite, too_large).cast(CENTS_TYPE)


def sum_cents(price: Column | str) -> Column:
    """Aggregate: the sum of ``cents(price)`` over finite prices, 0 when there are none."""
    return F.coalesce(F.sum(cents(price)), F.lit(0)).cast(CENTS_TYPE)
