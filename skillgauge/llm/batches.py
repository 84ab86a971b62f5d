"""Helpers shared by operators that work through texts in numpy, and by those that learn."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters handled in one numpy step; a single longer text forms a step of its own.
STEP_CHARACTERS = 500_000
HASH_STEPS = 1_000_000


def steps(texts: list[str], characters: int = STEP_CHARACTERS) -> Iterator[list[str]]:
    """Consecutive runs of texts with about so many characters each; together they are all."""
    run: list[str] = []
    size = 0
    for text in texts:
        if run and size + len(text) > characters:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of many ranges, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def balanced_sample(rows: DataFrame, label_col: str, id_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all if there are fewer.

    Rows are chosen by a hash of their id, so the same table always gives the same sample.
    Labels must be few: their counts pass through the driver. Rows without a label drop out.
    """
    counts = rows.where(F.col(label_col).isNotNull()).groupBy(label_col).count().collect()
    if not counts:
        return rows.limit(0)
    share = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(HASH_STEPS))
    wanted = F.lit(False)
    for label, count in counts:
        wanted |= (F.col(label_col) == F.lit(label)) & (share < int(np.ceil(HASH_STEPS * per_label / count)))
    return rows.where(wanted)
