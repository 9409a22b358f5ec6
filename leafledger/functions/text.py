"""Text normalization for comparisons that ignore case, accents and surrounding spaces."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    lit,
    nullif,
    regexp_replace,
    rtrim,
    translate,
    trim,
    try_element_at,
)


def fold_text(text: str) -> str:
    """Lowercase a Python string and strip accents. Use ``fold_case_and_accents`` for columns."""
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )


@cache
def _build_translation_table() -> tuple[str, str]:
    """Build ``translate`` arguments that map uppercase and accented letters to folded ones."""
    candidates = (
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if char.isprintable()
        and (char.lower() != char or unicodedata.decomposition(char))
    )
    folded = {char: fold_text(char) for char in candidates}
    replacements = {
        char: base for char, base in folded.items() if len(base) == 1 and base != char
    }
    return "".join(replacements), "".join(replacements.values())


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase a column and strip accents, whether precomposed or combining marks."""
    return regexp_replace(translate(text, *_build_translation_table()), r"\p{M}", "")


def normalize_text(text: Column | str) -> Column:
    """Fold case and accents and trim spaces, returning null if the result is empty."""
    return nullif(trim(fold_case_and_accents(text)), lit(""))


def canonicalize(text: Column | str, canonical_values: Sequence[str]) -> Column:
    """Return the matching canonical value or null, ignoring case, accents and trailing spaces."""
    map_args = [
        lit(item) for value in canonical_values for item in (fold_text(value), value)
    ]
    return try_element_at(create_map(*map_args), rtrim(fold_case_and_accents(text)))
