"""Normalize arbitrary column headers to unique snake_case names."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Straight and curly quotes, apostrophes, and Unicode combining marks.
_STRIPPED_CHARS = "[\"'‘’“”\\p{M}]"

# Word boundaries in camel case, such as subject|Id and AE|Verbatim.
_CAMEL_CASE_BOUNDARY = r"(?<=\p{Ll})(?=\p{Lu})|(?<=\p{Lu})(?=\p{Lu}\p{Ll})"

# Symbols that are meaningful in a header, mapped to their replacement words.
_SYMBOL_REPLACEMENTS = {"%": "percent", "#": "number"}


def snake_case(heading: Column) -> Column:
    """Convert a header to underscore-separated words of ``a-z`` and ``0-9``, starting with a letter.

    ``subjectId`` becomes ``subject_id``, ``# Visits`` becomes ``number_visits`` and ``1st Report``
    becomes ``x1st_report``. Names that are already normalized are unchanged.
    """
    name = F.translate(
        F.regexp_replace(heading, _STRIPPED_CHARS, ""), *_build_accent_mapping()
    )
    for symbol, word in _SYMBOL_REPLACEMENTS.items():
        name = F.replace(name, F.lit(symbol), F.lit(f" {word} "))
    name = F.lower(F.regexp_replace(name, _CAMEL_CASE_BOUNDARY, " "))
    name = F.btrim(F.regexp_replace(name, "[^a-z0-9]+", "_"), F.lit("_"))
    return F.regexp_replace(name, "^(?![a-z])", "x")


def deduplicate_names(names: Column) -> Column:
    """Append ``_2``, ``_3`` and so on to the second and later occurrences of each name in the array.

    A suffixed name may collide with another name, so this repeats until all are unique. Each pass
    resolves at least one name, so one pass per name is sufficient.
    """

    def suffix_duplicates(acc: Column, _: Column) -> Column:
        def add_suffix(name: Column, index: Column) -> Column:
            occurrence = F.size(
                F.filter(F.slice(acc, 1, index + 1), lambda other: other == name)
            )
            return F.concat_ws("_", name, F.nullif(occurrence, F.lit(1)).cast("string"))

        all_unique = F.size(F.array_distinct(acc)) == F.size(acc)
        return F.when(all_unique, acc).otherwise(F.transform(acc, add_suffix))

    return F.aggregate(names, names.cast("array<string>"), suffix_duplicates)


def clean_names(headers: Column) -> Column:
    """Convert an array of headers to unique snake_case names, preserving order."""
    return deduplicate_names(F.transform(headers, snake_case))


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return precomposed Latin characters and their ASCII base letters as arguments for ``translate``."""
    bases = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in range(0x80, 0x2200)
    }
    ascii_bases = {
        letter: base
        for letter, base in bases.items()
        if base.isascii() and base.isalpha()
    }
    return "".join(ascii_bases), "".join(ascii_bases.values())
