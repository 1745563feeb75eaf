"""Text without its accents."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters that Unicode takes apart into an ASCII letter and accents.
_TAKEN_APART = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))}
_BASES = {accented: base for accented, base in _TAKEN_APART.items() if base.isascii()}


def without_accents(text: Column) -> Column:
    """Accented Latin letters as their base letters, stored as one character or with combining marks."""
    return F.regexp_replace(F.translate(text, "".join(_BASES), "".join(_BASES.values())), r"\p{M}", "")
