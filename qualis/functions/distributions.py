"""Tail probabilities of the t and chi-square distributions as Spark columns.

Spark ships Apache Commons Math; ``try_reflect`` calls its regularised beta
and gamma functions on the executors, so p-values are computed next to the
statistics without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    call = F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args])
    return call.cast("double")


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees: I(dof / (dof + t^2); dof / 2, 1 / 2)."""
    x = dof / (dof + t * t)
    return _reflect_double(_BETA, "regularizedBeta", x, dof / F.lit(2.0), F.lit(0.5))


def chi_square_upper_p(chi2: Column, dof: Column) -> Column:
    """P(X >= chi2) for the chi-square distribution: Q(dof / 2, chi2 / 2)."""
    return _reflect_double(_GAMMA, "regularizedGammaQ", dof / F.lit(2.0), chi2 / F.lit(2.0))
