"""Strict parsing of manually entered dates and numbers.

A plain cast is too lenient: it accepts ``2025-04`` as a date and ``1e3`` as an amount. Each parser
here accepts one format, allowing surrounding spaces, and returns null for anything else.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, LongType

# Anchor with \z because $ would allow a trailing newline. 0000 is not a valid calendar year.
_TYPE_PATTERNS = {
    DateType: r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z",
    IntegerType: r"\A *[+-]?[0-9]+ *\z",
    LongType: r"\A *[+-]?[0-9]+ *\z",
    DecimalType: r"\A *[+-]?[0-9]+([.][0-9]+)? *\z",
}


def is_well_formed(text: Column, data_type: DataType) -> Column:
    """Check whether the text has the format required for ``data_type``, regardless of range."""
    pattern = _TYPE_PATTERNS.get(type(data_type))
    return text.rlike(pattern) if pattern else text.try_cast(data_type).isNotNull()


def parse(text: Column, data_type: DataType) -> Column:
    """Parse the text as ``data_type``, returning null if it is invalid.

    Extra decimal places are rounded half away from zero.
    """
    return when(is_well_formed(text, data_type), text.try_cast(data_type))
