"""Column expressions for card operation results and amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from fraudmart.schemas import TOTAL

# Valid oper_result values. Any other value counts as neither accepted nor declined.
ACCEPTED = "SUCCESS"
DECLINED = "REJECT"


def is_accepted(result_col: str = "oper_result") -> Column:
    return col(result_col) == ACCEPTED


def is_declined(result_col: str = "oper_result") -> Column:
    return col(result_col) == DECLINED


def total(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def accepted_total() -> Column:
    """Sum the amounts of accepted operations."""
    return total(when(is_accepted(), col("amt")))


def activity_counts() -> list[Column]:
    """Return aggregate expressions that count all ``operations`` and the ``declines`` among them."""
    return [count("*").alias("operations"), count_if(is_declined()).alias("declines")]


def activity_sums(amount_col: str) -> list[Column]:
    """Return aggregate expressions that roll up :func:`activity_counts` and ``amount_col`` from a finer grain."""
    return [
        F.sum("operations").alias("operations"),
        F.sum("declines").alias("declines"),
        total(amount_col).alias(amount_col),
    ]
