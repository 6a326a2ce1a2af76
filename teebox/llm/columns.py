"""Names for columns that an operator adds for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores added as ``df`` needs to tell them from its own columns."""
    own, free = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in own:
            name += "_"
        free.append(name)
    return free
