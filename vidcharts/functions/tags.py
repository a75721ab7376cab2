"""The tags of a video as an array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_list(tags: str = "tags") -> Column:
    """Distinct tags of a ``|``-joined text, in lower case, without quotes and edge spaces; ``[none]`` is no tag."""
    clean = F.transform(F.split(F.lower(tags), r"\|"), lambda t: F.trim(F.replace(t, F.lit('"'), F.lit(""))))
    return F.array_except(clean, F.array(F.lit(""), F.lit("[none]")))
