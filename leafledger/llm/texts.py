"""Column expressions for document text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_count


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, using ASCII whitespace as the delimiter."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long")
