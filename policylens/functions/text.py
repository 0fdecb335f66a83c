"""Text forms of stored results.

Cohort line:  ``<state>:<date>,<TAB><14 comma-joined level and notes values>``
Counts line:  ``<state>:<TAB><entries>``
Ranking line: ``<state><TAB><entries>``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from policylens.schema import COHORT_MEASURE_COLUMNS

TAB = "\t"


def cohort_line() -> Column:
    """The stored text of a cohort row (columns of ``COHORT_COLUMNS``)."""
    values = []
    for i, name in enumerate(COHORT_MEASURE_COLUMNS):
        if i:
            values.append(F.lit(","))
        values.append(F.col(name))
    return F.concat(F.col("state"), F.lit(":"), F.col("date_stamp"), F.lit("," + TAB), *values)


def counts_key() -> Column:
    """Sort key of the counts file: the state with its colon attached."""
    return F.concat(F.col("state"), F.lit(":"))


def counts_line() -> Column:
    return F.concat(F.col("state"), F.lit(":" + TAB), F.col("entries").cast("string"))


def ranking_line() -> Column:
    return F.concat(F.col("state"), F.lit(TAB), F.col("entries").cast("string"))


def cohort_line_state(line: Column | str) -> Column:
    """State of a stored cohort line: text before the first ',' and then before its first ':'."""
    line = F.col(line) if isinstance(line, str) else line
    return F.substring_index(F.substring_index(line, ",", 1), ":", 1)
