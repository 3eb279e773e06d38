"""Return recomputation from partly missing count components.

Each survey row reports spawners, broodstock removals and other removals,
sometimes as parts, sometimes only as totals, sometimes not at all. These
expressions rebuild one total return per row with NULL meaning "nothing was
reported", never "zero".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from redd.schemas import (
    BROODSTOCK_PARTS,
    BROODSTOCK_TOTAL,
    OTHER_REMOVALS,
    RETURN_COMPONENTS,
    SPAWNER_PARTS,
    SPAWNER_TOTAL,
)


def all_null(cols: Sequence[str]) -> Column:
    """True when every named column is NULL."""
    return F.coalesce(*[F.col(c) for c in cols]).isNull() if len(cols) > 1 else F.col(cols[0]).isNull()


def sum_parts(cols: Sequence[str]) -> Column:
    """Sum with NULL as 0; NULL when all parts are NULL."""
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in cols[1:]), F.coalesce(F.col(cols[0]), F.lit(0.0)))
    return F.when(~all_null(cols), total)


def spawners_recalc() -> Column:
    return sum_parts(SPAWNER_PARTS)


def broodstock_recalc() -> Column:
    return sum_parts(BROODSTOCK_PARTS)


def spawners() -> Column:
    """Spawners from parts, else the reported total, else 0."""
    return F.coalesce(spawners_recalc(), F.col(SPAWNER_TOTAL), F.lit(0.0))


def broodstock() -> Column:
    """Broodstock removals from parts, else the reported total, else 0."""
    return F.coalesce(broodstock_recalc(), F.col(BROODSTOCK_TOTAL), F.lit(0.0))


def total_return_new() -> Column:
    """Spawners + broodstock + other removals; NULL if all seven raw parts are NULL."""
    total = spawners() + broodstock() + F.coalesce(F.col(OTHER_REMOVALS), F.lit(0.0))
    return F.when(~all_null(RETURN_COMPONENTS), total)


def total_return_recalc() -> Column:
    """Recomputed total, else the reported total return to river."""
    return F.coalesce(total_return_new(), F.col("TOTAL_RETURN_TO_RIVER"))


def escapement(old_schema: bool = False) -> Column:
    """Measure of a survey row: the maximum estimate in the older extract
    layout, the recomputed total return otherwise. Resolved at plan time."""
    return F.col("MAX_ESTIMATE") if old_schema else total_return_recalc()
