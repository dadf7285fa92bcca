"""Text cleaning expressions: strict numeric text and region/province names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Whole-string pattern for an accepted measurement: optional minus, digits,
# optionally a dot followed by digits. ``\z`` is the absolute end, so a
# trailing newline is rejected (Java's ``$`` would let it through).
NUMERIC_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def numeric_text_accepted(text: Column) -> Column:
    """True when the space-trimmed text is a plain decimal number; NULL text is False.

    Rejects forms a cast would accept, such as ``1e3``, ``+4``, ``.5``, ``5.``
    and ``NaN``.
    """
    return F.coalesce(F.trim(text).rlike(NUMERIC_TEXT), F.lit(False))


def numeric_text_value(text: Column) -> Column:
    """The number held by accepted text, else NULL."""
    return F.when(numeric_text_accepted(text), F.trim(text).cast("double"))


def _accent_table() -> tuple[str, str]:
    """Precomposed Latin letters (U+00C0 .. U+024F) with their unaccented base letters.

    Derived from the Unicode decompositions, so ``translate`` can strip accents
    inside the JVM. Decomposed accents (combining marks) are removed separately.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x0250):
        ch = chr(cp)
        parts = unicodedata.normalize("NFKD", ch)
        if len(parts) > 1 and parts[0].isascii() and parts[0].isalpha() and all(
            unicodedata.combining(c) for c in parts[1:]
        ):
            src.append(ch)
            dst.append(parts[0])
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_table()


def region_code(name: Column) -> Column:
    """Lower-case, spaces and hyphens to ``_``, accents kept (``East-Harrow`` -> ``east_harrow``)."""
    return F.translate(F.lower(name), " -", "__")


def strip_accents(text: Column) -> Column:
    """Remove diacritics from lower-case Latin text."""
    return F.regexp_replace(F.translate(text, _ACCENTED, _BASE), r"\p{M}", "")


def region_compact(name: Column) -> Column:
    """Column-name form: lower-case, no spaces, hyphens or accents (``Lièvremont`` -> ``lievremont``)."""
    return strip_accents(F.regexp_replace(region_code(name), "_", ""))


def display_form(code: Column) -> Column:
    """Display form of a code: ``_`` to spaces, each word capitalized."""
    return F.initcap(F.regexp_replace(code, "_", " "))


def compact_name(name: str) -> str:
    """Driver-side twin of :func:`region_compact`, for building column names."""
    decomposed = unicodedata.normalize("NFKD", name.lower())
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return bare.replace(" ", "").replace("-", "")


def _nfc_batch(text: pd.Series) -> pd.Series:
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


_NFC_UDF = None


def nfc(text: Column) -> Column:
    """Unicode NFC normalization (composes decomposed accents), Arrow-batched.

    Spark SQL has no Unicode normalization function, so this is a vectorized
    pandas UDF; it only runs over request text, never over the feeds.
    """
    global _NFC_UDF
    if _NFC_UDF is None:
        _NFC_UDF = pandas_udf(_nfc_batch, "string")
    return _NFC_UDF(text)


def province_key(text: Column) -> Column:
    """Match key for free-text province input: trimmed, NFC, lower-case, separators to ``_``."""
    return region_code(nfc(F.trim(text)))


def coerce_int(text: Column) -> Column:
    """Text to a nullable integer: whole numbers (``7``, ``7.0``, `` 8 ``) parse; fractions,
    words and empty text become NULL. Never raises under ANSI mode."""
    as_double = F.trim(text).try_cast("double")
    whole = as_double.isNotNull() & (as_double == F.floor(as_double)) & (F.abs(as_double) < 2.0 ** 31)
    return F.when(whole, as_double.cast("int"))
