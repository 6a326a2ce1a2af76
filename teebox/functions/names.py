"""Name handling: display names, match keys, cleaning and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker that field files put in front of a withdrawn player's name.
WITHDRAWN_PREFIX = "WITHDRAWN - "


def full_name(first: Column | str, last: Column | str) -> Column:
    """'first last'; null when either part is null."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def match_key(text: Column) -> Column:
    """Lower case with every space and hyphen removed; the join key between sources."""
    # two replacements take half the time of translating character by character
    return F.replace(F.replace(F.lower(text), F.lit(" "), F.lit("")), F.lit("-"), F.lit(""))


def remove_markers(text: Column) -> Column:
    """Drop everything from the first ' (' through the last ')', e.g. an amateur '(a)'."""
    return F.regexp_replace(text, r"(?s) \(.*\)", "")


def clean_board_name(text: Column) -> Column:
    """Board spelling without markers and without hyphens."""
    return F.translate(remove_markers(text), "-", "")


def strip_withdrawn(text: Column) -> Column:
    """Remove a leading 'WITHDRAWN - ' marker."""
    return F.when(text.startswith(WITHDRAWN_PREFIX), F.substring(text, len(WITHDRAWN_PREFIX) + 1, 1 << 30)).otherwise(text)


def trim_ws(text: Column) -> Column:
    """Trim leading and trailing white space of any kind (newlines and Unicode spaces included)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def person_key(text: Column) -> Column:
    """Trimmed, inner runs of spaces collapsed, lower case."""
    return F.lower(F.regexp_replace(F.trim(text), " +", " "))


def email_key(text: Column) -> Column:
    """Trimmed and lower-cased email; empty becomes null."""
    e = F.lower(F.trim(text))
    return F.when(e != "", e)


def is_blank(text: Column) -> Column:
    """Null or the empty string."""
    return text.isNull() | (text == "")


def title_case(text: Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter; lower-case the rest.

    "o'brannagh" becomes "O'Brannagh". The text is split before every letter
    that follows a non-letter, so each piece starts with the letter to capitalise.
    Names of plain letters and spaces, nearly all of them, need no splitting.
    """
    pieces = F.split(text, r"(?<=\P{L})(?=\p{L})")
    cased = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(text.rlike(r"^[A-Za-z ]*\z"), F.initcap(text)).when(text.isNotNull(), F.array_join(cased, ""))
