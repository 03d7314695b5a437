"""Power-value expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp_power(c) -> Column:
    """Negative active power (a turbine's own consumption) becomes 0.0; NULL stays NULL.

    ``greatest(c, 0)`` is not used because it turns NULL into 0.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c < 0, F.lit(0.0)).otherwise(c)
