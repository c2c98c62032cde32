"""Probability functions as Spark column expressions.

Spark has no normal or t distribution functions.  The normal quantile is
Wichura's algorithm AS 241 (Applied Statistics 37, 1988) written as plain
arithmetic, so it runs per row in generated code.  Distribution functions
that are only needed on one-row results (p-values) call Apache Commons Math,
which ships with Spark, through ``reflect``; ``reflect`` is evaluated on a
projected column, never inside an aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of AS 241 (PPND16): central region, then the two tail regions.
_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
      1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
      3.3430575583588128105e4, 2.5090809287301226727e3]
_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
      5.2264952788528545610e3]
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
      3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
      2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9]
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
      2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15]


def _poly(coefs: list[float], x: Column) -> Column:
    """Horner evaluation of sum(coefs[k] * x**k)."""
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def norm_ppf(p) -> Column:
    """Standard normal quantile; NULL outside (0, 1)."""
    p = _col(p).cast("double")
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_central) / _poly(_B, r_central)
    r_tail = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    near = _poly(_C, r_tail - F.lit(1.6)) / _poly(_D, r_tail - F.lit(1.6))
    far = _poly(_E, r_tail - F.lit(5.0)) / _poly(_F, r_tail - F.lit(5.0))
    tail = F.when(r_tail <= 5.0, near).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return (F.when((p <= 0) | (p >= 1), F.lit(None).cast("double"))
            .when(F.abs(q) <= 0.425, central)
            .otherwise(signed_tail))


def norm_pdf(z) -> Column:
    """Standard normal density."""
    z = _col(z).cast("double")
    return F.exp(-z * z / 2.0) / F.lit(math.sqrt(2.0 * math.pi))


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *args).cast("double")


def norm_cdf(z) -> Column:
    """Standard normal distribution function, Phi(z) = erfc(-z / sqrt 2) / 2."""
    z = _col(z).cast("double")
    value = _reflect_double("org.apache.commons.math3.special.Erf", "erfc",
                            -z / F.lit(math.sqrt(2.0))) / 2.0
    return F.when(z.isNull() | F.isnan(z), F.lit(None).cast("double")).otherwise(value)


def norm_sf(z) -> Column:
    """Upper tail 1 - Phi(z), accurate far in the tail."""
    return norm_cdf(-_col(z).cast("double"))


def regularized_beta(x, a, b) -> Column:
    """Regularised incomplete beta I_x(a, b)."""
    x, a, b = (_col(v).cast("double") for v in (x, a, b))
    value = _reflect_double("org.apache.commons.math3.special.Beta", "regularizedBeta", x, a, b)
    return F.when(x.isNull() | a.isNull() | b.isNull(), F.lit(None).cast("double")).otherwise(value)


def t_sf(t, df) -> Column:
    """Upper tail P(T > t) of Student's t with ``df`` degrees of freedom."""
    t, df = _col(t).cast("double"), _col(df).cast("double")
    half_tail = regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5)) / 2.0
    return F.when(t.isNull() | df.isNull() | (df <= 0), F.lit(None).cast("double")) \
        .when(t >= 0, half_tail).otherwise(F.lit(1.0) - half_tail)


def t_cdf(t, df) -> Column:
    """P(T <= t) of Student's t."""
    return t_sf(-_col(t).cast("double"), df)


def p_value_t(t, df, alternative: str) -> Column:
    """p-value of a t statistic for 'two-sided', 'greater' or 'less'."""
    t = _col(t).cast("double")
    if alternative == "greater":
        return t_sf(t, df)
    if alternative == "less":
        return t_cdf(t, df)
    if alternative == "two-sided":
        return F.least(F.lit(1.0), t_sf(F.abs(t), df) * 2.0)
    raise ValueError(f"unknown alternative {alternative!r}")


def p_value_z(z, alternative: str) -> Column:
    """p-value of a standard-normal statistic for 'two-sided', 'greater' or 'less'."""
    z = _col(z).cast("double")
    if alternative == "greater":
        return norm_sf(z)
    if alternative == "less":
        return norm_cdf(z)
    if alternative == "two-sided":
        return F.least(F.lit(1.0), norm_sf(F.abs(z)) * 2.0)
    raise ValueError(f"unknown alternative {alternative!r}")


def normal_quantile_literal(p: float) -> float:
    """Standard normal quantile of a constant, for parameters fixed at plan time."""
    from statistics import NormalDist
    return NormalDist().inv_cdf(p)
