"""Column expressions for normalizing person names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    lit,
    lower,
    regexp_replace,
    replace,
    sort_array,
    split,
    translate,
    trim,
)

from polyloom.functions.text import join_parts, strip_whitespace

# Lowercase Latin-1 letters and their ASCII equivalents.
_ACCENTED_CHARS = "àáâãäåçèéêëìíîïðñòóôõöøùúûüýÿ"
_UNACCENTED_CHARS = "aaaaaaceeeeiiiidnoooooouuuuyy"
_DIGRAPHS = {"ß": "ss", "æ": "ae", "þ": "th"}

# Central European and Cyrillic letters and their closest ASCII equivalents. The hard and soft signs are dropped.
_TRANSLITERATION_SOURCE = (
    "ąăćčďđęěğıłńňőřśşšșťțůűźżž" "абвгдеёжзийклмнопрстуфхцчшщыэюяъь"
)
_TRANSLITERATION_TARGET = "aaccddeegilnnorssssttuuzzz" "abvgdeezzijklmnoprstufhccssyeua"

_QUALIFIER_PATTERN = r"\([^)]*\)"
_SEPARATOR_PATTERN = "[^a-zÀ-ÿ]+"


def full_name(given_name: Column | str, family_name: Column | str) -> Column:
    """Join the given and family names with a space. Either may be null; two nulls give an empty string."""
    return strip_whitespace(join_parts(" ", given_name, family_name))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, strip accents and parenthesized qualifiers, and separate words with single spaces.

    A word is a run of ASCII and Latin-1 letters; any other character is a separator.
    """
    normalized = regexp_replace(
        regexp_replace(lower(name), _QUALIFIER_PATTERN, " "), _SEPARATOR_PATTERN, " "
    )
    for char, replacement in _DIGRAPHS.items():
        normalized = replace(normalized, lit(char), lit(replacement))
    return trim(translate(normalized, _ACCENTED_CHARS, _UNACCENTED_CHARS))


def fingerprint(text: Column | str) -> Column:
    """Sort and deduplicate space-separated words to produce an order-independent key."""
    return array_join(array_distinct(sort_array(split(text, " "))), " ")


def first_and_last_words(text: Column | str) -> Column:
    """Keep only the first and last words of a space-separated string."""
    return regexp_replace(text, " .* ", " ")


def name_key(name: Column | str) -> Column:
    """Build a join key that ignores case, accents, middle names, qualifiers and word order.

    ``Zoë Q. Marlow (poet)`` and ``MARLOW, Zoe`` both give ``marlow zoe``. A name without letters gives
    an empty string. Different people can share a key, so reconciliation also compares birth years.
    """
    return fingerprint(first_and_last_words(normalize_name(name)))


def transliterate(name: Column | str) -> Column:
    """Lowercase a name and transliterate Cyrillic and Central European letters to ASCII.

    :func:`normalize_name` treats these letters as separators. Apply this first when recall matters more than
    compatibility with existing keys.
    """
    return translate(lower(name), _TRANSLITERATION_SOURCE, _TRANSLITERATION_TARGET)
