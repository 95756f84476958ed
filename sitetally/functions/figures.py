"""Column expressions for sums and proportional allocation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when


def coalesce_zero(column: Column | str) -> Column:
    return coalesce(column, lit(0))


def total(column: Column | str, where: Column | None = None) -> Column:
    """Sum ``column``, optionally filtered by ``where``, returning 0 instead of null."""
    column = col(column) if isinstance(column, str) else column
    return coalesce_zero(F.sum(column if where is None else when(where, column)))


def totals(*names: str) -> list[Column]:
    """Sum each named column, aliasing the result to the same name."""
    return [total(name).alias(name) for name in names]


def rounded_share(weight: Column, total_weight: Column, amount: Column) -> Column:
    """Allocate ``amount`` pro rata by weight, rounding half to even. Zero or null weights give 0.

    Divide before multiplying: the reverse order rounds some ties differently.
    """
    return coalesce_zero(rint(try_divide(weight, total_weight) * amount).cast("long"))
