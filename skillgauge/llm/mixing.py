"""Mixing a corpus to target weights by iterative proportional fitting.

Tokens are summed over every combination of the attributes (say source, language and topic).
Raking then scales the combinations in turn until each attribute's shares meet their targets.
The scales are the probabilities with which documents are sampled, so none may exceed one. The
sample is the largest whose expected token shares are the targets. Targets that contradict each
other on the corpus at hand give way to the closest shares that can be had together.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHER = "(other)"
PRECISION = 1e-4
HASH_STEPS = 1 << 52

log = logging.getLogger(__name__)


def rake(
    tokens: np.ndarray, targets: list[np.ndarray], size: float, rounds: int = 300
) -> tuple[np.ndarray, float]:
    """Probabilities per cell that bring each axis to ``size`` tokens in the target shares.

    Also returns how far the worst share is off: with probabilities of at most one, a large
    ``size`` may be out of reach.
    """
    chance = np.full_like(tokens, size / tokens.sum())
    off = 0.0
    for _ in range(rounds):
        off = 0.0
        for axis, target in enumerate(targets):
            others = tuple(k for k in range(tokens.ndim) if k != axis)
            now = (tokens * chance).sum(axis=others)
            off = max(off, np.abs(now / size - target).max())
            factor = np.divide(target * size, now, out=np.zeros_like(now), where=now > 0)
            chance = np.minimum(chance * np.expand_dims(factor, others), 1)
        if off < PRECISION / 10:
            break
    return chance, off


def closest_shares(tokens: np.ndarray, targets: list[np.ndarray], rounds: int = 5_000) -> np.ndarray:
    """Shares per cell whose sums along each axis are as close to the targets as can be.

    Close means the least sum of the axes' Kullback-Leibler divergences. The mean of the cells
    scaled to each axis in turn comes nearer with every round.
    """
    cells = tokens / tokens.sum()
    for _ in range(rounds):
        scaled = np.zeros_like(cells)
        for axis, target in enumerate(targets):
            others = tuple(k for k in range(tokens.ndim) if k != axis)
            now = cells.sum(axis=others)
            scaled += cells * np.expand_dims(np.divide(target, now, out=np.zeros_like(now), where=now > 0), others)
        scaled /= scaled.sum()
        moved, cells = np.abs(scaled - cells).max(), scaled
        if moved < PRECISION / 1e5:
            break
    return cells


def largest_mix(tokens: np.ndarray, targets: list[np.ndarray]) -> tuple[np.ndarray, float]:
    """The probabilities of the largest sample that meets the targets, and how far the worst
    share is off.

    Targets of categories without tokens are shared out over the others. If combinations
    without tokens rule the targets out at every size, the closest shares take their place.
    """
    if not tokens.sum():
        return np.ones_like(tokens), 0.0
    axes = [tuple(k for k in range(tokens.ndim) if k != axis) for axis in range(tokens.ndim)]
    possible = []
    for others, target in zip(axes, targets):
        held = tokens.sum(axis=others) > 0
        wanted = np.where(held, target, 0)
        possible.append(wanted / wanted.sum() if wanted.sum() else held / held.sum())
    low, high = 0.0, float(tokens.sum())
    best, off = rake(tokens, possible, high)
    if off >= PRECISION:
        # A sample of the smallest cell's size takes no probability beyond one.
        low = float(tokens[tokens > 0].min())
        best, off = rake(tokens, possible, low)
        if off >= PRECISION:
            cells = closest_shares(tokens, possible)
            possible = [cells.sum(axis=others) for others in axes]
            drawn = np.divide(cells, tokens, out=np.zeros_like(cells), where=tokens > 0)
            low = 1 / drawn.max()
            best = drawn * low
        for _ in range(30):
            size = (low + high) / 2
            chance, off = rake(tokens, possible, size)
            if off < PRECISION:
                low, best = size, chance
            else:
                high = size
    kept = tokens * best
    return best, max(np.abs(kept.sum(axis=others) / kept.sum() - target).max() for others, target in zip(axes, targets))


def mix_to_targets(
    docs: DataFrame,
    targets: dict[str, dict[str, float]],
    id_col: str = "doc_id",
    tokens_col: str = "tokens",
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``mix_weight``, ``mix_probability``, ``mix_selected`` and ``mix_off`` added.

    ``targets`` maps each attribute column to its categories' shares of the tokens. They may
    add up to less than one: all other categories together, and NULL, get the rest and keep
    their proportions to one another. ``mix_weight`` is the factor from the share that the
    document's combination of categories has now to its share in the mix. A document is
    selected by a hash of its id, so repeated rows share their fate and a rerun selects the
    same. Documents without tokens take their combination's probability too. ``mix_off`` is
    how far the worst expected share is off its target, the same for all documents; a warning
    is logged if the targets cannot be met. Columns of the input with the new names are replaced.
    """
    columns = list(targets)
    names = [[*map(str, targets[column]), OTHER] for column in columns]
    shares = []
    for column in columns:
        given = np.array(list(targets[column].values()), dtype=float)
        if (given < 0).any() or given.sum() > 1 + 1e-9:
            raise ValueError(f"the shares of {column} must not be negative or add up to more than one")
        shares.append(np.append(given, max(0.0, 1 - given.sum())))

    def cell(column: str, known: list[str]):
        value = F.col(column).cast("string")
        return F.coalesce(F.array_position(F.array(*map(F.lit, known)), value).cast("int"), F.lit(0))

    # One row per combination of listed categories: as many as the targets allow, at any size.
    sums = (
        docs.groupBy(*(cell(column, known[:-1]).alias(f"c{k}") for k, (column, known) in enumerate(zip(columns, names))))
        .agg(F.sum(F.coalesce(F.col(tokens_col), F.lit(0)).cast("double")).alias("sum"))
        .collect()
    )
    tokens = np.zeros([len(known) for known in names])
    for row in sums:
        # Position 0 means unlisted, which lies last.
        tokens[tuple(int(place) - 1 for place in row[:-1])] += row["sum"]
    chances, off = largest_mix(tokens, shares)
    if off > PRECISION:
        log.warning("the targets cannot all be met: a share of the mix is off by %.4f", off)
    kept = (tokens * chances).sum() / max(tokens.sum(), 1.0)

    # The flat place of a document's combination picks its figures from short literal arrays.
    place = F.lit(0)
    for column, known in zip(columns, names):
        listed = cell(column, known[:-1])
        place = place * len(known) + F.when(listed == 0, len(known) - 1).otherwise(listed - 1)
    chance = F.element_at(F.array(*map(F.lit, chances.ravel().tolist())), place + 1)
    drawn = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit(seed)), F.lit(HASH_STEPS)) / float(HASH_STEPS)
    return (
        docs.withColumn("mix_probability", chance)
        .withColumn("mix_weight", F.col("mix_probability") / (kept or 1.0))
        .withColumn("mix_selected", drawn < F.col("mix_probability"))
        .withColumn("mix_off", F.lit(float(off)))
    )
