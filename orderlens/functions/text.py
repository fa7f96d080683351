"""Language-independent word tokenization of free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_words(*columns: str) -> Column:
    """Return the distinct case-folded words in the given text columns.

    Uppercasing first folds letters with multiple lowercase forms, such as sharp s and final sigma.
    """
    # Spark's optimizer would collapse directly nested case conversions into the outermost one.
    case_folded = F.lower(F.trim(F.upper(F.concat_ws(" ", *map(F.lower, columns)))))
    return F.array_distinct(
        F.regexp_extract_all(case_folded, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
