"""What a link such as `https://host/data/rides_2022-03.parquet` says about its file.

A missing separator leaves the text whole; nothing is trimmed or changed in case.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    replace,
    substring,
    substring_index,
    when,
)

from hailmark.functions.calendar import is_month_key
from hailmark.functions.columns import ColumnOrName, as_column

SOURCE_PREFIX = "source/"


def file_name_of(url: ColumnOrName) -> Column:
    """Extract everything after the URL's last slash, including any query string."""
    return substring_index(url, "/", -1)


def extract_year_text(file_name: ColumnOrName = "file_name") -> Column:
    """Extract the unvalidated year: the last '_'-separated token before the first '-'."""
    return substring_index(substring_index(file_name, "-", 1), "_", -1)


def extract_valid_year(file_name: ColumnOrName = "file_name") -> Column:
    """Return the result of `extract_year_text` if it is four digits, otherwise null."""
    year_text = extract_year_text(file_name)
    return when(year_text.rlike(r"\A[0-9]{4}\z"), year_text)


def file_month(file_name: ColumnOrName = "file_name") -> Column:
    """Extract the month key: the first six characters after the last '_', ignoring any '-'."""
    return substring(replace(substring_index(file_name, "_", -1), lit("-")), 1, 6)


def is_well_formed(file_name: ColumnOrName = "file_name") -> Column:
    """Check whether the name has a four-digit year and a valid month in that year. Never null."""
    month = file_month(file_name)
    return coalesce(
        is_month_key(month) & month.startswith(extract_valid_year(file_name)),
        lit(False),
    )


def target_key(file_name: ColumnOrName = "file_name") -> Column:
    """Build the file's expected object key: `source/YEAR/NAME`."""
    return concat(
        lit(SOURCE_PREFIX), extract_year_text(file_name), lit("/"), as_column(file_name)
    )
