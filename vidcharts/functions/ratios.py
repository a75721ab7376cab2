"""The four engagement ratios as built-in expressions.

Each ratio is an unrounded double quotient.  ``try_divide`` returns NULL for
a zero or NULL divisor, so a ratio is never infinite or NaN; a NULL numerator
also gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vidcharts.schemas import RATIO_COLUMNS


def _ratio(numerator: str, denominator: str) -> Column:
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))


def ratio_columns(
    views: str = "views", likes: str = "likes", dislikes: str = "dislikes", comments: str = "comments"
) -> dict[str, Column]:
    """Likes, dislikes and comments per view, and likes per dislike, keyed by output name."""
    return {
        "likes_to_views_ratio": _ratio(likes, views),
        "dislikes_to_views_ratio": _ratio(dislikes, views),
        "comments_to_views_ratio": _ratio(comments, views),
        "likes_to_dislikes_ratio": _ratio(likes, dislikes),
    }


def all_ratios_defined() -> Column:
    cond = F.lit(True)
    for name in RATIO_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    return cond
