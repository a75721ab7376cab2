"""Column expressions for the record rule and for typing raw snapshot text.

A delivered record is accepted only when each field has the shape the chart
scraper writes.  Every check here is a built-in Spark expression, so the rule
runs inside whole-stage code generation and filters before any shuffle.
All checks treat a NULL field as failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed field widths of accepted records.
VIDEO_ID_LENGTH = 11
CHANNEL_ID_LENGTH = 24
DATE_TEXT_LENGTH = 20

# Host and file names of accepted thumbnail links.
THUMBNAIL_HOST = "https://img.vidthumbs.invalid/vi/"
THUMBNAIL_FILES = ("/default.jpg", "/default_live.jpg")

# Reasons a record is set aside, in the order the checks are applied.
REJECTION_REASONS = (
    "bad_video_id",
    "bad_channel_id",
    "bad_category",
    "bad_date",
    "bad_counter",
    "bad_thumbnail",
    "bad_flag",
)

_DIGITS = r"\A[0-9]+\z"
_CATEGORY = r"\A[0-9]{1,2}\z"
_ISO_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _true(cond: Column) -> Column:
    """A check that is false, not NULL, when its input is NULL."""
    return F.coalesce(cond, F.lit(False))


def thumbnail_pattern(host: str = THUMBNAIL_HOST) -> str:
    escaped = host.replace(".", r"\.")
    files = "|".join(f.replace(".", r"\.") for f in THUMBNAIL_FILES)
    return rf"(?s)\A{escaped}.{{{VIDEO_ID_LENGTH}}}(?:{files})\z"


def day_of(text: str | Column) -> Column:
    """The date in the first ten characters of an ISO text, NULL when they are not one."""
    head = F.substring(_col(text), 1, 10)
    return F.when(head.rlike(_ISO_DAY), head.try_cast("date"))


_ISO_INSTANT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def timestamp_of(text: str | Column) -> Column:
    """A UTC ISO timestamp text (``YYYY-MM-DDTHH:MM:SSZ``) as TIMESTAMP_NTZ, NULL if unreadable.

    Built from its fields, so the session time zone never shifts the wall
    clock (parsing through a zoned timestamp would move times that fall in a
    daylight-saving gap).
    """
    c = _col(text)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(c.rlike(_ISO_INSTANT), made)


def utc_date(moment: Column, dtype: str) -> Column:
    """The UTC date of a ``timestamp`` or ``timestamp_ntz``, whatever the session's time zone."""
    if dtype == "timestamp_ntz":
        return moment.cast("date")
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int"))


def counter_of(text: str | Column) -> Column:
    """A counter as a 64-bit number: ASCII digits only, anything else (empty included) is NULL."""
    c = _col(text)
    return F.when(c.rlike(_DIGITS), c.try_cast("bigint"))


def flag_of(text: str | Column) -> Column:
    """``true``/``false`` in any case as a boolean, anything else NULL."""
    lowered = F.lower(_col(text))
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def video_id_ok(video_id: str = "video_id") -> Column:
    return _true(F.length(_col(video_id)) == VIDEO_ID_LENGTH)


def channel_id_ok(channel_id: str = "channel_id") -> Column:
    return _true(F.length(_col(channel_id)) == CHANNEL_ID_LENGTH)


def category_ok(category_id: str = "category_id") -> Column:
    return _true(_col(category_id).rlike(_CATEGORY))


def dates_ok(published_at: str = "published_at", trending_date: str = "trending_date") -> Column:
    return _true(
        (F.length(_col(published_at)) == DATE_TEXT_LENGTH)
        & (F.length(_col(trending_date)) == DATE_TEXT_LENGTH)
        & day_of(trending_date).isNotNull()
    )


def counters_ok(*counters: str) -> Column:
    """Every counter is empty or ASCII digits only; a NULL counter fails.

    The counters are joined with ``|`` and matched by one expression: no
    digit run can hold ``|``, and ``concat_ws`` skips a NULL, which leaves too
    few separators, so this equals checking each counter on its own.
    """
    names = counters or ("view_count", "likes", "dislikes", "comment_count")
    joined = F.concat_ws("|", *[_col(n) for n in names])
    pattern = r"\A" + r"\|".join(["[0-9]*"] * len(names)) + r"\z"
    return _true(joined.rlike(pattern))


def thumbnail_ok(thumbnail_link: str = "thumbnail_link", host: str = THUMBNAIL_HOST) -> Column:
    return _true(_col(thumbnail_link).rlike(thumbnail_pattern(host)))


def flags_ok(comments_disabled: str = "comments_disabled", ratings_disabled: str = "ratings_disabled") -> Column:
    return _true(
        _col(comments_disabled).isin("True", "False") & _col(ratings_disabled).isin("True", "False")
    )


def rejection_reason(host: str = THUMBNAIL_HOST) -> Column:
    """The first failed check of a raw record, NULL when the record is accepted."""
    checks = [
        video_id_ok(),
        channel_id_ok(),
        category_ok(),
        dates_ok(),
        counters_ok(),
        thumbnail_ok(host=host),
        flags_ok(),
    ]
    reason = None
    for check, name in zip(checks, REJECTION_REASONS):
        reason = F.when(~check, F.lit(name)) if reason is None else reason.when(~check, F.lit(name))
    return reason


def record_ok(host: str = THUMBNAIL_HOST) -> Column:
    """True when a raw record passes every check of the record rule."""
    return (
        video_id_ok()
        & channel_id_ok()
        & category_ok()
        & dates_ok()
        & counters_ok()
        & thumbnail_ok(host=host)
        & flags_ok()
    )
