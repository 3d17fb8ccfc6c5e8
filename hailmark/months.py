"""Month keys (yyyyMM) as plain Python values, for selecting partitions."""

import re
from collections.abc import Iterable

Month = str | None


def _month_to_index(month: str) -> int:
    if not re.fullmatch(r"[0-9]{4,}(0[1-9]|1[0-2])", month):
        raise ValueError(f"{month!r} is not a month of the form yyyyMM")
    return int(month[:-2]) * 12 + int(month[-2:]) - 1


def _index_to_month(index: int) -> str:
    year, month = divmod(index, 12)
    return f"{year:04d}{month + 1:02d}"


def month_range(first: str, last: str) -> list[str]:
    """Return all months from `first` to `last`, inclusive."""
    return [
        _index_to_month(index)
        for index in range(_month_to_index(first), _month_to_index(last) + 1)
    ]


def shift_months(months: Iterable[Month], offset: int) -> set[str]:
    """Shift each month by `offset` calendar months, skipping null months."""
    return {
        _index_to_month(_month_to_index(month) + offset)
        for month in months
        if month is not None
    }
