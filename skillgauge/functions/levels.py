"""Seniority rules: ordered substring tests over the search text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default rule list, checked in order; the first level with a matching phrase wins and
# documents matching none are Junior. Phrases are lower case and matched as substrings.
DEFAULT_LEVEL_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Senior", ("senior", "experiencia: 5", "experiencia: 4")),
    ("Arquitecto", ("arquitect", "architect")),
)
DEFAULT_LEVEL = "Junior"


def seniority_of(
    search_text: Column,
    rules: Sequence[tuple[str, Sequence[str]]] = DEFAULT_LEVEL_RULES,
    default: str = DEFAULT_LEVEL,
) -> Column:
    """One level per document from lower-case phrases found in its search text."""
    expr = None
    for level, phrases in rules:
        cond = None
        for phrase in phrases:
            test = search_text.contains(phrase.lower())
            cond = test if cond is None else (cond | test)
        if cond is None:
            continue
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
