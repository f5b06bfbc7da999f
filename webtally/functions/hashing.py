"""Deterministic text hash classes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_class(text: Column, classes: int = 4) -> Column:
    """MD5 of the UTF-8 text, read as an unsigned big-endian integer, modulo `classes`.

    For a power-of-two class count up to 16 only the last hex digit of the
    digest matters, so the class is that digit modulo `classes`; this stays a
    JVM expression with no overflow. Other counts reduce the digest in two
    64-bit halves. NULL text gives NULL.
    """
    digest = F.md5(text)
    if classes <= 16 and 16 % classes == 0:
        return (F.conv(F.substring(digest, 32, 1), 16, 10).cast("int") % classes).cast("int")
    # (hi * 2^64 + lo) mod k, computed with unsigned halves as decimals.
    hi = F.conv(F.substring(digest, 1, 16), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(digest, 17, 16), 16, 10).cast("decimal(38,0)")
    k = F.lit(classes).cast("decimal(38,0)")
    two64 = F.lit(str(2**64 % classes)).cast("decimal(38,0)")
    return F.pmod(F.pmod(hi, k) * two64 + F.pmod(lo, k), k).cast("int")
