"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row generator so that later filters cannot be pushed beneath it.

    Catalyst pushes a filter below the projection that defines the filtered
    columns, substituting their defining expressions; for expensive ones (a
    JSON parse, regular expressions) the filter then recomputes them, once
    per reference, next to the projection.  A filter on a generator's output
    stays above it, so the columns are computed once per row.  The generator
    runs inside whole-stage code generation and adds no shuffle.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and continue from there.

    Reliable checkpoints live on the shared storage named by
    ``spark.checkpoint.dir``, so a lost executor does not force recomputing
    the upstream plan.
    """
    from aeolus.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
