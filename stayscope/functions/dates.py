"""Review dates written in Vietnamese prose, e.g. 'Đã nhận xét vào 25 tháng 7 năm 2023'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day, the word 'tháng' (month), month, optionally 'năm' (year), then a 4-digit year.
REVIEW_DATE_PATTERN = r"([0-9]{1,2})\s+tháng\s+([0-9]{1,2})\s+(?:năm\s+)?([0-9]{4})"


def review_day(text: Column) -> Column:
    """Date of the first 'D tháng M [năm] YYYY' phrase, read as written.

    No match, NULL text or an impossible calendar date (31 February, month 13)
    gives NULL; day and month are never swapped.
    """
    day = F.regexp_extract(text, REVIEW_DATE_PATTERN, 1)
    month = F.regexp_extract(text, REVIEW_DATE_PATTERN, 2)
    year = F.regexp_extract(text, REVIEW_DATE_PATTERN, 3)
    stamp = F.concat_ws("-", year, month, day)
    return F.when(day != "", F.try_to_date(stamp, "yyyy-M-d"))


def month_end(day: Column) -> Column:
    """Label a date by the last day of its calendar month."""
    return F.last_day(day)
