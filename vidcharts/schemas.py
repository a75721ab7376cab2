"""Declared schemas of the snapshot, chart and metrics tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 snapshot fields in delivery order, under the names of the raw tables.
SNAPSHOT_FIELDS = [
    "video_id",
    "title",
    "published_at",
    "channel_id",
    "channel_title",
    "category_id",
    "trending_date",
    "tags",
    "view_count",
    "likes",
    "dislikes",
    "comment_count",
    "thumbnail_link",
    "comments_disabled",
    "ratings_disabled",
]

COUNTER_FIELDS = ["view_count", "likes", "dislikes", "comment_count"]

# Raw records: every field is text exactly as delivered.
RAW_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in SNAPSHOT_FIELDS + ["description"]]
)

_TYPED_FIELDS = {
    "video_id": T.StringType(),
    "title": T.StringType(),
    "published_at": T.TimestampNTZType(),
    "channel_id": T.StringType(),
    "channel_title": T.StringType(),
    "category_id": T.StringType(),
    "trending_date": T.DateType(),
    "tags": T.StringType(),
    "view_count": T.LongType(),
    "likes": T.LongType(),
    "dislikes": T.LongType(),
    "comment_count": T.LongType(),
    "thumbnail_link": T.StringType(),
    "comments_disabled": T.BooleanType(),
    "ratings_disabled": T.BooleanType(),
}

# Typed snapshot fields, as in the chart table.
TYPED_SNAPSHOT_SCHEMA = T.StructType([T.StructField(n, _TYPED_FIELDS[n]) for n in SNAPSHOT_FIELDS])

# The ranked chart table: typed snapshot fields, the place, and the country.
CHART_SCHEMA = T.StructType(
    TYPED_SNAPSHOT_SCHEMA.fields
    + [T.StructField("ranking", T.IntegerType()), T.StructField("country", T.StringType())]
)

RATIO_COLUMNS = [
    "likes_to_views_ratio",
    "dislikes_to_views_ratio",
    "comments_to_views_ratio",
    "likes_to_dislikes_ratio",
]

# Per-key snapshot after duplicate resolution.
SNAPSHOT_KEY = ["country", "video_id", "trending_date"]
DEDUPED_COLUMNS = SNAPSHOT_KEY + ["views", "likes", "dislikes", "comments", "category"]

# The 11 columns of a metrics file, in file order (country comes from the folder).
METRICS_FILE_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("trending_date", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in RATIO_COLUMNS]
    + [
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("dislikes", T.LongType()),
        T.StructField("comments", T.LongType()),
        T.StructField("category", T.StringType()),
    ]
)

METRICS_COLUMNS = SNAPSHOT_KEY + RATIO_COLUMNS + ["views", "likes", "dislikes", "comments", "category"]
