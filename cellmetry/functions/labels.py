"""Label and key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a whole number: optional sign, digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Text that reads as a whole number possibly written with a zero fraction.
WHOLE_NUMBER_TEXT = r"^[+-]?[0-9]+(\.0*)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(c) -> Column:
    """Lower-case (Unicode rules) then strip leading/trailing U+0020 spaces.

    Spark's ``trim`` removes only the space character, so tabs and no-break
    spaces survive and keep such labels distinct from the declared ones.
    """
    return F.trim(F.lower(_col(c)))


def channel_name(field, robot) -> Column:
    """``<field>_<robot>`` such as ``fx_1``; null if either part is null."""
    return F.concat(_col(field), F.lit("_"), _col(robot).cast("string"))


def robot_from_label(label) -> Column:
    """First run of decimal digits in a label (``distance1_total`` -> 1)."""
    digits = F.regexp_extract(_col(label), r"(\d+)", 1)
    return F.when(digits != "", digits.try_cast("long"))


def text_to_bigint(c) -> Column:
    """Strict text to bigint: after trimming spaces, sign and digits only."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))


def whole_text_to_bigint(c) -> Column:
    """Text to bigint accepting ``2`` and ``2.0``; anything else is null."""
    t = F.trim(_col(c))
    whole = F.regexp_replace(t, r"\.0*\z", "")
    return F.when(t.rlike(WHOLE_NUMBER_TEXT), whole.try_cast("long"))
