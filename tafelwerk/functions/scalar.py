"""Scalar column functions with the semantics of Python and R code.

Spark's built-ins differ from the conventions analysts bring along: string
positions are 1-based, `round` rounds half up, `%` keeps the dividend's sign,
`split` keeps a leading empty token, `weekofyear` counts ISO weeks and
`dayofweek` starts at 1 on Sunday. These helpers state the other conventions
as JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tafelwerk.functions.dates import GERMAN_MONTHS, GERMAN_WEEKDAYS


def round_half_even(x: Column, digits: int = 0) -> Column:
    """Banker's rounding, as R's round and Python's round."""
    return F.bround(x, digits)


def py_mod(a: Column, b: Column) -> Column:
    """Python's `%`: the result takes the divisor's sign."""
    return (a % b + b) % b


def clip(x: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def py_slice(s: Column, start: int | None = None, stop: int | None = None,
             step: int = 1) -> Column:
    """Python string slice s[start:stop:step]: 0-based, half-open, negative
    indices count from the end, a negative step walks backwards."""
    if step == 0:
        raise ValueError("slice step cannot be zero")
    n = F.length(s)

    def bound(i: int | None, default: Column, low: int, high: Column) -> Column:
        if i is None:
            return default
        v = F.lit(i) + n if i < 0 else F.lit(i)
        return F.least(F.greatest(v, F.lit(low)), high)
    if step > 0:
        a = bound(start, F.lit(0), 0, n)
        b = bound(stop, n, 0, n)
        idx = F.when(b > a, F.sequence(a, b - 1, F.lit(step)))
    else:
        a = bound(start, n - 1, -1, n - 1)
        b = bound(stop, F.lit(-1), -1, n - 1)
        idx = F.when(a > b, F.sequence(a, b + 1, F.lit(step)))
    chars = F.transform(idx, lambda i: s.substr(i + 1, F.lit(1)))
    return F.coalesce(F.array_join(chars, ""), F.when(s.isNotNull(), F.lit("")))


def r_substr(s: Column, first: int, last: int) -> Column:
    """R's substr/str_sub: 1-based inclusive positions."""
    return F.substring(s, first, last - first + 1)


def py_find(s: Column, sub: str) -> Column:
    """Python's str.find: 0-based index of the first match, -1 if absent."""
    return F.instr(s, sub) - 1


def split_words(s: Column) -> Column:
    """Python's str.split(): words between runs of white space, no empty
    tokens at either end."""
    return F.regexp_extract_all(s, F.lit(r"\S+"), 0)


def paste(*cols: Column, sep: str = " ") -> Column:
    """R's paste: concatenation with a separator, nulls written as NA."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("NA")) for c in cols])


def is_decimal(s: Column) -> Column:
    """Python's str.isdecimal: non-empty and only decimal digits."""
    return s.rlike(r"^\p{Nd}+$")


def format_thousands(x: Column, digits: int = 2, sep: str = ",", point: str = ".") -> Column:
    """Number with grouped thousands, e.g. 12,500.00 (or 12.500,00)."""
    out = F.format_number(x, digits)
    if (sep, point) == (",", "."):
        return out
    return F.translate(out, ",.", sep + point)


def percent(x: Column, digits: int = 1) -> Column:
    """Share as percent text, e.g. 0.257 -> '25.7%'."""
    return F.concat(F.format_number(x * 100, digits), F.lit("%"))


def week_blocks(ts: Column) -> Column:
    """R's week(): 7-day blocks counted from 1 January."""
    return (F.floor((F.dayofyear(ts) - 1) / 7) + 1).cast("int")


def wday_sunday0(ts: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(ts) - 1).cast("int")


def weekday_de(ts: Column) -> Column:
    days = F.array(*[F.lit(d) for d in GERMAN_WEEKDAYS])
    return F.element_at(days, F.pmod(F.dayofweek(ts) + 5, F.lit(7)) + 1)


def month_de(ts: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in GERMAN_MONTHS]), F.month(ts))


def difftime(a: Column, b: Column, unit: str = "days") -> Column:
    """a - b as a fractional number of seconds, minutes, hours, days or weeks."""
    seconds = (F.unix_micros(a.cast("timestamp")) - F.unix_micros(b.cast("timestamp"))) / 1e6
    scale = {"secs": 1, "mins": 60, "hours": 3600, "days": 86400, "weeks": 604800}[unit]
    return seconds / scale


def py_index(arr: Column, i: int) -> Column:
    """arr[i] with Python indexing (negative from the end); null when out of range."""
    return F.try_element_at(arr, F.lit(i + 1) if i >= 0 else F.lit(i))


def up_to_first(arr: Column, value) -> Column:
    """The array up to and including the first element equal to ``value``, null without one."""
    position = F.array_position(arr, value)
    return F.when(position > 0, F.slice(arr, 1, position.cast("int")))


def remove_first(arr: Column, value) -> Column:
    """list.remove: drop only the first element equal to ``value``."""
    pos = F.array_position(arr, F.lit(value))
    return F.when(pos > 0, F.concat(F.slice(arr, 1, pos - 1),
                                    F.slice(arr, pos + 1, F.size(arr)))).otherwise(arr)


def recycled(a: Column, b: Column, op) -> Column:
    """Element-wise ``op`` of two arrays, recycling the shorter one as R does."""
    n = F.greatest(F.size(a), F.size(b))
    return F.transform(F.sequence(F.lit(0), n - 1), lambda i: op(
        F.element_at(a, F.pmod(i, F.size(a)) + 1), F.element_at(b, F.pmod(i, F.size(b)) + 1)))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def map_upsert(m: Column, key, value) -> Column:
    """dict.update for one entry."""
    return F.map_concat(F.map_filter(m, lambda k, v: k != F.lit(key)),
                        F.create_map(F.lit(key), F.lit(value)))


def map_delete(m: Column, key) -> Column:
    return F.map_filter(m, lambda k, v: k != F.lit(key))


def lognormal(mu: float, sd: float, seed: int) -> Column:
    """Seeded lognormal draws (distribution, not draws, match other tools)."""
    return F.exp(F.lit(mu) + F.lit(sd) * F.randn(seed))


def jitter(x: Column, amount: float, seed: int) -> Column:
    """Uniform noise in [-amount, amount] added to x."""
    return x + (F.rand(seed) * 2 - 1) * amount
