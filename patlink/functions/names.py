"""Company-name cleaning, typed years and pair identifiers as Spark Column expressions.

All expressions are built-in functions, so they run inside whole-stage codegen
on the executors; no Python runs per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Legal forms stripped when no legal-form table is given, already in cleaned form.
DEFAULT_LEGAL_FORMS = (
    "INCORPORATED", "INC", "CORPORATION", "CORP", "COMPANY", "CO", "LIMITED", "LTD",
    "LLC", "LP", "PLC", "GMBH", "AG", "SA", "NV", "BV", "KK",
)

# Characters deleted outright: full stop, apostrophe and right single quotation mark.
_DELETED = r"[.'’]"
# A run of characters that are neither Unicode letters, marks nor digits.
_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"

PAIR_SEPARATOR = "\u001f"


def normalise(col: Column) -> Column:
    """Steps 1-5 of cleaning: upper-case, drop dots and apostrophes, '&' to AND,
    separator runs to one space, trim."""
    c = F.upper(col)
    c = F.regexp_replace(c, _DELETED, "")
    c = F.regexp_replace(c, "&", " AND ")
    c = F.regexp_replace(c, _SEPARATORS, " ")
    return F.trim(c)


def legal_form_words(legal_forms: DataFrame | None, column: str = "form") -> list[str]:
    """The cleaned, distinct legal forms of a legal-form table.

    The table is a fixed lookup list, independent of the data's size; Spark
    cleans it, and its distinct words become one regular expression.
    """
    if legal_forms is None:
        return list(DEFAULT_LEGAL_FORMS)
    cleaned = (legal_forms.select(normalise(F.col(column)).alias("w"))
               .where(F.col("w").isNotNull() & (F.col("w") != ""))
               .distinct())
    return sorted({r["w"] for r in cleaned.collect()}, key=lambda w: (-len(w), w))


def trailing_forms_pattern(forms: Iterable[str]) -> str:
    """Pattern whose first group is the name without its trailing legal forms.

    The first group holds at least the first word; each stripped form may be
    preceded by AND.  Forms are whole words (cleaned names are single-spaced).
    """
    words = sorted({f for f in forms if f}, key=lambda w: (-len(w), w))
    if not words:
        return ""
    alternatives = "|".join(re.escape(w).replace("\\ ", " ") for w in words)
    return rf"^(.+?)(?:(?: AND)? (?:{alternatives}))+$"


def clean_name(col: Column, forms: Iterable[str] = DEFAULT_LEGAL_FORMS) -> Column:
    """The match key of a raw company name, or null when nothing is left."""
    base = normalise(col)
    pattern = trailing_forms_pattern(forms)
    stripped = F.regexp_replace(base, pattern, "$1") if pattern else base
    return F.nullif(stripped, F.lit(""))


def sort_words(key: Column) -> Column:
    """The key's space-separated words sorted by code point, joined by one space."""
    return F.array_join(F.array_sort(F.split(key, " ")), " ")


def typed_year(col: Column) -> Column:
    """Year text trimmed and read as an integer when it is digits with an optional '.0'."""
    t = F.trim(col)
    return F.when(t.rlike(r"^[0-9]+(\.0)?\z"),
                  F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("int"))


def is_blank(col: Column) -> Column:
    """True when the text is null or only spaces."""
    return col.isNull() | (F.trim(col) == "")


def pair_id(source: Column, target: Column) -> Column:
    """'p' followed by the lower-case hex MD5 of source, U+001F, target (UTF-8)."""
    return F.concat(F.lit("p"), F.md5(F.concat(source, F.lit(PAIR_SEPARATOR), target)))
