"""Distribution tails for p-values, evaluated in the JVM.

Spark has no ``erf`` or incomplete gamma function, but it ships Apache Commons
Math; ``reflect`` calls its static methods.  Both stay accurate far into the
tail (a chi-square p-value of 1e-63 is reproduced exactly).  Apply them to
summary rows, not to every input row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *args).cast("double")


def chi2_upper_tail(statistic: Column, dof: Column) -> Column:
    """P(X >= statistic) for X chi-square with ``dof`` degrees of freedom."""
    x = statistic.cast("double")
    k = dof.cast("double")
    return (
        F.when(x.isNull() | k.isNull() | (k <= 0), F.lit(None).cast("double"))
        .when(x <= 0, F.lit(1.0))
        .otherwise(
            _reflect(
                "org.apache.commons.math3.special.Gamma",
                "regularizedGammaQ",
                k / 2.0,
                x / 2.0,
            )
        )
    )


def normal_two_sided(z: Column) -> Column:
    """Two-sided standard normal tail, 2 P(Z >= |z|) = erfc(|z| / sqrt 2)."""
    zz = z.cast("double")
    return F.when(zz.isNull() | F.isnan(zz), F.lit(None).cast("double")).otherwise(
        _reflect(
            "org.apache.commons.math3.special.Erf",
            "erfc",
            F.abs(zz) / F.lit(math.sqrt(2.0)),
        )
    )
