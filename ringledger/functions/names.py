"""Name normalization and fuzzy matching functions."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    overlay,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    sort_array,
    split,
    transform,
    translate,
    try_divide,
    when,
)

# Maps each accented lowercase Latin letter to its base letter.
_BASE_LETTERS = {
    letter: decomposed[0]
    for letter in map(chr, (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)))
    if letter.islower()
    and (decomposed := unicodedata.normalize("NFD", letter)) != letter
}


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase text and strip accents, both precomposed and combining."""
    folded = translate(
        lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return replace(regexp_replace(folded, r"\p{M}", ""), lit("ß"), lit("ss"))


def name_key(name: Column) -> Column:
    """Return a name's normalized words in sorted order, or null if it has no words.

    For example, ``Diaz, Ana`` and ``ANA DÍAZ`` produce the same key.
    """
    words = regexp_extract_all(fold_case_and_accents(name), lit(r"\p{L}+"), 0)
    return nullif(array_join(sort_array(words), " "), lit(""))


def one_letter_shorter(text: Column) -> Column:
    """Return all single-character deletion variants of the text.

    If two strings are one edit apart, they share a variant or one is a variant of the other.
    """
    return transform(
        sequence(lit(1), length(text)), lambda pos: overlay(text, lit(""), pos, 1)
    )


def name_similarity(left: Column, right: Column) -> Column:
    """Return the normalized Levenshtein similarity of two name keys, from 0 to 1 (identical).

    A typo in a first letter can change the sort order of two words, so the reversed word order is
    also compared.
    """
    right_reversed = array_join(reverse(split(right, " ")), " ")
    distance = least(levenshtein(left, right), levenshtein(left, right_reversed))
    max_length = greatest(length(left), length(right))
    return when(left == right, 1.0).otherwise(1 - try_divide(distance, max_length))
