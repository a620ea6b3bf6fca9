"""ZIP code normalisation.

Text sources hold five-digit ZIPs, ZIP+4 codes, padded values and junk such as
``N/A``; integer sources have lost their leading zeros. These expressions map a
raw value to a five-digit ZIP or NULL, entirely inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIVE_OR_ZIP4 = r"^[0-9]{5}(-[0-9]{4})?$"
FOUR_DIGITS = r"^[0-9]{4}$"


def zip5_text(col: Column | str, pad_four_digits: bool = False) -> Column:
    """Trimmed five digits, or five digits + '-' + four digits, give the five digits.

    With ``pad_four_digits`` a four-digit value (a ZIP that lost its leading zero)
    gets one leading zero. Anything else is NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    expr = F.when(t.rlike(FIVE_OR_ZIP4), F.substring(t, 1, 5))
    if pad_four_digits:
        expr = expr.when(t.rlike(FOUR_DIGITS), F.concat(F.lit("0"), t))
    return expr


def zip5_int(col: Column | str, strict: bool = False) -> Column:
    """An integer ZIP written as text; texts shorter than five characters get leading zeros, longer ones stay whole.

    With ``strict`` only values 1..99999 are ZIPs; others give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    written = c.cast("string")
    padded = F.when(F.length(written) < 5, F.lpad(written, 5, "0")).otherwise(written)
    if strict:
        return F.when((c >= 1) & (c <= 99999), padded)
    return F.when(c.isNotNull(), padded)
