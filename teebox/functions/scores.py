"""Parsing of score, position and integer tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score tokens that mean a player is out of the tournament.
OUT_TOKENS = ("CUT", "WD", "DQ")

_SIGNED_INT = r"^[+-]?[0-9]+$"


def parse_signed_int(text: Column) -> Column:
    """An optionally signed integer as INT; anything else (or overflow) null."""
    return F.when(text.rlike(_SIGNED_INT), text.try_cast("int"))


def parse_to_par(token: Column) -> Column:
    """Score to par: 'E' and '-' are 0, a signed integer is its value, else null."""
    return F.when(token.isin("E", "-"), F.lit(0)).otherwise(parse_signed_int(token))


def parse_position(pos: Column) -> Column:
    """Board position without the tie mark ('T3' is 3); '-' or text gives null."""
    return parse_signed_int(F.regexp_replace(pos, "^T", ""))


def score_state(to_par: Column) -> Column:
    """'CUT', 'WD' or 'DQ' when the token is one of those, else 'OK'."""
    return F.when(to_par.isin(*OUT_TOKENS), to_par).otherwise(F.lit("OK"))
