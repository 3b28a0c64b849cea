"""Text cleaning functions that handle all Unicode whitespace, not just the ASCII space."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    rlike,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def has_content(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character; null for null input."""
    return rlike(text, lit(r"\P{IsWhite_Space}"))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def normalize(text: Column | str) -> Column:
    """Trim and lowercase text such as email addresses and campaign tags."""
    return lower(strip(text))


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim; null if the result is empty."""
    return empty_to_null(trim(regexp_replace(text, r"\p{IsWhite_Space}+", " ")))


def title_case(text: Column | str) -> Column:
    """Capitalize each sequence of letters, so ``d'arvo 3mm`` becomes ``D'Arvo 3Mm``."""

    def capitalize(token: Column) -> Column:
        first_char = substring(token, 1, 1)
        rest = substr(lower(token), length(lower(first_char)) + 1)
        return when(
            first_char.rlike(r"\p{L}"), concat(upper(first_char), rest)
        ).otherwise(token)

    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, capitalize), "")
