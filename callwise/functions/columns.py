"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_from(col: str | Column, positive: str = "yes") -> Column:
    """1 when the value equals ``positive`` exactly, else 0 (null included)."""
    return F.when(col_or(col).eqNullSafe(F.lit(positive)), 1).otherwise(0).cast("int")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round half to even on the scaled value, as pandas does."""
    return F.bround(x, digits)


def is_not_sentinel(col: str | Column, sentinel: int) -> Column:
    """True when the value is not the 'never' marker (null counts as not the marker)."""
    return ~col_or(col).eqNullSafe(F.lit(sentinel))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def f1(precision: Column, recall: Column) -> Column:
    return ratio_or_zero(F.lit(2.0) * precision * recall, precision + recall)


def utc_start(ts: Column, unit: str) -> Column:
    """First instant of the UTC calendar ``unit`` ('month', 'quarter' ...) that holds ``ts``, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    return F.timestamp_seconds(F.unix_date(F.trunc(day, unit)) * 86400)


def yes_no_label(c: Column) -> Column:
    """1 for exactly 'yes', 0 for exactly 'no', null for anything else."""
    return F.when(c == "yes", 1).when(c == "no", 0).cast("int")


def strip_spaces(c: Column) -> Column:
    """The text without surrounding white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")



def float_text(v: Column) -> Column:
    """A double written the way Python writes floats (shortest round-trip digits).

    Spark already writes the shortest digits but switches to exponent form outside
    [1e-3, 1e7); Python does so outside [1e-4, 1e16) and writes exponents as 'e-05'.
    The exponent forms, and only they, are taken apart and rewritten accordingly; NaN and infinities become 'nan', 'inf'.
    """
    s = v.cast("string")
    pattern = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(s, pattern, 1)
    lead = F.regexp_extract(s, pattern, 2)
    frac_raw = F.regexp_extract(s, pattern, 3)
    frac = F.when(frac_raw == "0", F.lit("")).otherwise(frac_raw)
    exp = F.regexp_extract(s, pattern, 4).try_cast("int")
    digits = F.concat(lead, frac)
    big = F.when(
        F.length(frac) <= exp, F.concat(sign, F.rpad(digits, exp + 1, "0"), F.lit(".0"))
    ).otherwise(
        F.concat(sign, F.substr(digits, F.lit(1), exp + 1), F.lit("."), F.substr(digits, exp + 2, F.length(digits)))
    )
    small = F.concat(sign, F.lit("0.000"), digits)
    exp_text = F.concat(F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")), F.lpad(F.abs(exp).cast("string"), 2, "0"))
    scientific = F.concat(sign, lead, F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), frac)), F.lit("e"), exp_text)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(v), F.lit("nan"))
        .when(v == F.lit(float("inf")), F.lit("inf"))
        .when(v == F.lit(float("-inf")), F.lit("-inf"))
        .when(~s.contains("E"), s)
        .when(exp.isNull(), s)
        .when((exp >= 7) & (exp <= 15), big)
        .when(exp == -4, small)
        .otherwise(scientific)
    )
