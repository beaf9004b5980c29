"""Vote expressions over per-tree prediction columns.

Votes are plain arithmetic over the trees' prediction columns of one row, so an ensemble's
prediction needs no shuffle and no array functions. Ties go to the lowest class id: the winner
is the greatest ``(score, -class)`` pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _tally(preds: Sequence[Column], cls: int, weights: Sequence[int] | None) -> Column:
    terms = []
    for i, p in enumerate(preds):
        w = 1 if weights is None else int(weights[i])
        terms.append(F.when(p == F.lit(cls), F.lit(w)).otherwise(F.lit(0)).cast("bigint"))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def vote_struct(preds: Sequence[Column], classes: Sequence[int],
                weights: Sequence[int] | None = None) -> Column:
    """Struct ``(score, neg_class)`` of the winning class among ``classes``."""
    if not preds:
        raise ValueError("a vote needs at least one tree")
    pairs = [F.struct(_tally(preds, c, weights).alias("score"), F.lit(-c).alias("neg_class"))
             for c in sorted(set(classes))]
    return pairs[0] if len(pairs) == 1 else F.greatest(*pairs)


def hard_vote(preds: Sequence[Column], classes: Sequence[int]) -> Column:
    """Class predicted by the most trees, ties to the lowest class id."""
    return (-vote_struct(preds, classes).getField("neg_class")).cast("int")
