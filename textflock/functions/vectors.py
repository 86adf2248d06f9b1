"""Dense-vector expressions over ``array<float|double>`` columns.

Norms are computed in double precision.  A per-row scalar used inside an
array lambda is passed in through ``array_repeat`` + ``zip_with`` rather than
referenced from the lambda body: Catalyst would otherwise inline the scalar's
expression into the lambda and recompute it for every element.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

DEFAULT_THRESHOLD = 0.7
DEFAULT_DIM = 64
DEFAULT_MODEL = "enc-2"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sum_squares(v) -> Column:
    return F.aggregate(_c(v), F.lit(0.0).cast("double"),
                       lambda acc, x: acc + x.cast("double") * x.cast("double"))


def l2_norm(v) -> Column:
    return F.sqrt(sum_squares(v))


def has_non_finite(v) -> Column:
    return F.exists(_c(v), lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def all_zero(v) -> Column:
    return F.forall(_c(v), lambda x: x == 0)


def scale(v, divisor) -> Column:
    """Each element divided by a per-row scalar, in double."""
    v = _c(v)
    return F.zip_with(v, F.array_repeat(_c(divisor), F.size(v)),
                      lambda x, d: x.cast("double") / d)


def unit_vector(v) -> Column:
    """``v / |v|``; NULL for NULL, empty, all-zero or non-finite vectors."""
    v = _c(v)
    bad = v.isNull() | (F.size(v) == 0) | has_non_finite(v) | all_zero(v)
    return F.when(~bad, scale(v, l2_norm(v)))


def quality_status(v="embedding", model_version="model_version",
                   dim: int = DEFAULT_DIM, model: str = DEFAULT_MODEL) -> Column:
    """First applying status: null, wrong_dim, not_finite, zero, other_model, ok."""
    v, mv = _c(v), _c(model_version)
    return (F.when(v.isNull(), F.lit("null"))
            .when(F.size(v) != dim, F.lit("wrong_dim"))
            .when(has_non_finite(v), F.lit("not_finite"))
            .when(all_zero(v), F.lit("zero"))
            .when(mv.isNull() | (mv != model), F.lit("other_model"))
            .otherwise(F.lit("ok")))


def squared_distance(a, b) -> Column:
    """Sum of squared element differences, in double."""
    diffs = F.zip_with(_c(a), _c(b), lambda x, y: (x.cast("double") - y.cast("double"))
                       * (x.cast("double") - y.cast("double")))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, z: acc + z)


def dot(a, b) -> Column:
    prods = F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, z: acc + z)


def centroid(ls="ls", n="n") -> Column:
    return scale(ls, _c(n).cast("double"))


def radius_from_summary(n="n", ls="ls", ss="ss") -> Column:
    """``sqrt(max(0, ss/n - |ls/n|^2))`` of a cluster-feature summary."""
    nn = _c(n).cast("double")
    return F.sqrt(F.greatest(F.lit(0.0), _c(ss) / nn - sum_squares(ls) / (nn * nn)))
