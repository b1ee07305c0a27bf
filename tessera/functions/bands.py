"""Lower-inclusive bands for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands: everything under 30 is Twenties, 50 and over is Fifties.
AGE_EDGES = (30, 40, 50)
AGE_LABELS = ("Twenties", "Thirties", "Forties", "Fifties")


def band(c: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the band holding the value; band i covers [edges[i-1], edges[i]).

    ``labels`` has one more entry than ``edges``.  NULL stays NULL.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have one more entry than edges")
    v = F.col(c) if isinstance(c, str) else c
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(v < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def age_group(c: Column | str) -> Column:
    return band(c, AGE_EDGES, AGE_LABELS)
