"""Review date text to dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_review_date(text: Column) -> Column:
    """Year-month-day text, zero padded or not, to a date; NULL when impossible.

    ``2005-7-6`` and ``2005-07-06`` are the same day; ``2004-2-30`` and
    ``0000-0-0`` give NULL instead of failing the job.
    """
    cleaned = F.regexp_replace(text, r"^\s+|\s+$", "")
    well_formed = cleaned.rlike(r"^\d{1,4}-\d{1,2}-\d{1,2}$")
    return F.when(well_formed, F.try_to_date(cleaned, "y-M-d"))


def may_fall_between(text: Column, start, end) -> Column | None:
    """A condition on raw date text that every date in [start, end] satisfies, or None.

    It compares the text as a string, so Parquet can test it against row-group
    statistics: four-digit years from start to end, plus text that starts with
    white space (every white-space character sorts before ``0``).  It only
    narrows the rows; the exact test on the parsed date must still follow.
    """
    if start.year < 1000 or end.year > 9999:
        return None
    in_years = (text >= F.lit(f"{start.year:04d}-")) & (text < F.lit(f"{end.year:04d}."))
    return in_years | (text < F.lit("0"))
