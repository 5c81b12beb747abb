"""String column expressions. The warehouse always stores empty strings as null."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, expr, lit, nullif


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def card_key(card_num_col: str = "card_num") -> Column:
    """Remove spaces from the card number, since sources group its digits differently. Other whitespace is kept.

    Spark inlines this expression into every null check that it pushes down. The CASE form lets those checks
    simplify to the cheap condition, so the replacement is evaluated only once.
    """
    without_spaces = f"replace(coalesce({card_num_col}, ''), ' ', '')"
    return expr(
        f"CASE WHEN ltrim({card_num_col}) != '' THEN {without_spaces} END"
    ).alias("card_key")


def full_name() -> Column:
    """Concatenate last name, first name and patronymic. Null parts keep their separator to preserve positions."""
    parts = array("last_name", "first_name", "patronymic")
    return array_join(parts, " ", null_replacement="").alias("fio")
