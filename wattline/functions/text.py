"""Number text in the formats the service writes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_double_text(c: Column) -> Column:
    """Shortest round-trip digits with a fraction or an exponent.

    Exponent form is used from 1e7 up and below 1e-3: '1120.0', '-0.5',
    '1.23456785E7', '1.0E-4'.  This is the JVM's own rendering of a double,
    which Spark uses for casts to string.
    """
    return c.cast("string")


def plain_double_text(c: Column) -> Column:
    """Shortest round-trip digits without an exponent.

    Integers carry no fraction: '155', '49.981', '0.0001', '-12'.  Built from
    the JVM's shortest rendering by moving the decimal point, so no digits
    are invented or lost.
    """
    s = c.cast("string")
    neg = F.startswith(s, F.lit("-"))
    body = F.regexp_replace(s, "^-", "")
    # Plain rendering: drop a '.0' fraction.
    plain = F.regexp_replace(body, r"\.0$", "")
    # Exponent rendering d.fffE[-]n.
    lead = F.regexp_extract(body, r"^([0-9])\.([0-9]+)E(-?[0-9]+)$", 1)
    frac = F.regexp_extract(body, r"^([0-9])\.([0-9]+)E(-?[0-9]+)$", 2)
    exp = F.regexp_extract(body, r"^([0-9])\.([0-9]+)E(-?[0-9]+)$", 3).cast("int")
    frac = F.regexp_replace(frac, "0+$", "")
    digits = F.concat(lead, frac)
    n = F.length(digits)
    pos = F.when(
        n - 1 <= exp,
        F.concat(digits, F.repeat(F.lit("0"), exp - (n - 1))),
    ).otherwise(
        F.concat(F.substr(digits, F.lit(1), exp + 1), F.lit("."), F.substr(digits, exp + 2))
    )
    negexp = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    expo = F.when(exp >= 0, pos).otherwise(negexp)
    out = F.when(F.instr(body, "E") > 0, expo).otherwise(plain)
    return F.when(c.isNull(), None).otherwise(F.concat(F.when(neg, "-").otherwise(""), out))
