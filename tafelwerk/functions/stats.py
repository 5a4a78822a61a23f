"""Statistical column functions.

Spark has no error function or incomplete beta function. The inverse normal
CDF is written as a JVM-side expression (Wichura's AS241 rational
approximation) so it can run on every row. Tail probabilities of the normal
and Student t distributions are Arrow-batched pandas UDFs; operators call them
only on aggregated rows (one per group or per pair), never on raw rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

SQRT2 = math.sqrt(2.0)


def nan_to_null(col: Column | str) -> Column:
    """Double column with NaN turned into SQL NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def _poly(r: Column, coefs: list[float]) -> Column:
    """Horner evaluation; ``coefs`` from the highest power down."""
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * r + F.lit(c)
    return acc


# Wichura (1988), Algorithm AS241 (PPND16), coefficients from the highest power
# of r down to the constant term, for the central, intermediate and far tail.
_A = [2.5090809287301226727e+3, 3.3430575583588128105e+4, 6.7265770927008700853e+4,
      4.5921953931549871457e+4, 1.3731693765509461125e+4, 1.9715909503065514427e+3,
      1.3314166789178437745e+2, 3.3871328727963666080e+0]
_B = [5.2264952788528545610e+3, 2.8729085735721942674e+4, 3.9307895800092710610e+4,
      2.1213794301586595867e+4, 5.3941960214247511077e+3, 6.8718700749205790830e+2,
      4.2313330701600911252e+1, 1.0]
_C = [7.7454501427834140764e-4, 2.2723844989269184583e-2, 2.4178072517745061177e-1,
      1.2704582524523683826e+0, 3.6478483247632046050e+0, 5.7694972214606914055e+0,
      4.6303378461565452959e+0, 1.4234371107496835773e+0]
_D = [1.0507500716444168432e-9, 5.4759380849953449460e-4, 1.5198666563616457197e-2,
      1.4810397642748007459e-1, 6.8976733498510000455e-1, 1.6763848301838038494e+0,
      2.0531916266377588219e+0, 1.0]
_E = [2.0103343992922881327e-7, 2.7115555687434875782e-5, 1.2426609473880784386e-3,
      2.6532189526576123093e-2, 2.9656057182850489123e-1, 1.7848265399172913358e+0,
      5.4637849111641143699e+0, 6.6579046435011037772e+0]
_F = [2.0442631033899397856e-15, 1.4215117583164458887e-7, 1.8463183175100546818e-5,
      7.8686913114561325910e-4, 1.4875361290850614853e-2, 1.3692988092273580531e-1,
      5.9983220655588793769e-1, 1.0]


def normal_quantile(p: Column | str) -> Column:
    """Standard normal quantile of a probability column (null outside (0, 1))."""
    p = F.col(p) if isinstance(p, str) else p
    q = p - F.lit(0.5)
    r_mid = F.lit(0.180625) - q * q
    central = q * _poly(r_mid, _A) / _poly(r_mid, _B)
    r_tail = F.sqrt(-F.log(F.when(q <= 0, p).otherwise(F.lit(1.0) - p)))
    near = _poly(r_tail - 1.6, _C) / _poly(r_tail - 1.6, _D)
    far = _poly(r_tail - 5.0, _E) / _poly(r_tail - 5.0, _F)
    tail = F.when(r_tail <= 5.0, near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return (F.when((p <= 0) | (p >= 1), F.lit(None).cast("double"))
            .when(F.abs(q) <= 0.425, central)
            .otherwise(tail))


def normal_pdf(z: Column) -> Column:
    return F.exp(-0.5 * z * z) / F.lit(math.sqrt(2.0 * math.pi))


def _erfc_array(x: np.ndarray) -> np.ndarray:
    out = np.full(x.shape, np.nan)
    ok = ~np.isnan(x)
    out[ok] = [math.erfc(v) for v in x[ok]]
    return out


@F.pandas_udf(DoubleType())
def normal_cdf(z: pd.Series) -> pd.Series:
    """Standard normal CDF (for aggregated rows)."""
    x = z.to_numpy(dtype="float64", na_value=np.nan)
    return pd.Series(0.5 * _erfc_array(-x / SQRT2))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 100000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p_value(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


@F.pandas_udf(DoubleType())
def t_two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student t p-value (for aggregated rows)."""
    tv = t.to_numpy(dtype="float64", na_value=np.nan)
    dv = df.to_numpy(dtype="float64", na_value=np.nan)
    return pd.Series([t_two_sided_p_value(a, b) for a, b in zip(tv, dv)], dtype="float64")


def nan_safe(col: Column) -> Column:
    """NaN (from a UDF) back to NULL."""
    return F.nanvl(col, F.lit(None).cast("double"))


def uniform_of(key: Column | str, seed: int, draw: int = 0) -> Column:
    """A number from 0 to below 1 that depends on the key, the seed and the number of the draw
    alone, not on other rows or their partitions. Different draws are independent."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(draw), key), 12) + 0.5) / float(1 << 52)


def normal_of(key: Column | str, seed: int, draw: int = 0) -> Column:
    """A standard normal number drawn like :func:`uniform_of`."""
    return normal_quantile(uniform_of(key, seed, draw))
