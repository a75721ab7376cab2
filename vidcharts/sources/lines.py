"""Line-by-line ingest of snapshot CSV files under the strict record rule.

This reader never joins physical lines: a record is accepted only when its
first physical line, on its own, reads as 15 quoted snapshot fields followed by
the opening quote of the description.  Header lines, description
continuations and malformed records are rejected.  Because every line is
judged alone, the work splits anywhere inside a file, which suits very large
delivery files that a multi-line CSV parse would have to read in one task.

Input is a DataFrame of lines ``(file_name, line_no, line)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidcharts.functions import records as R
from vidcharts.functions.records import THUMBNAIL_HOST

_SEP = "\u0000"


def snapshot_line_pattern(host: str = THUMBNAIL_HOST) -> str:
    """The strict record rule for one physical line, with 15 capture groups."""
    thumb = host.replace(".", r"\.") + r".{11}/default(?:_live)?\.jpg"
    fields = [
        r"(.{11})",  # video_id
        r"(.*)",  # title, greedy
        r"(.{20})",  # published_at
        r"(.{24})",  # channel_id
        r"(.*?)",  # channel_title, shortest
        r"([0-9]{1,2})",  # category_id
        r"(.{20})",  # trending_date
        r"(.*?)",  # tags, shortest
        r"([0-9]*)",  # view_count
        r"([0-9]*)",  # likes
        r"([0-9]*)",  # dislikes
        r"([0-9]*)",  # comment_count
        f"({thumb})",  # thumbnail_link
        r"(True|False)",  # comments_disabled
        r"(True|False)",  # ratings_disabled
    ]
    return r'(?s)\A"' + '","'.join(fields) + r'",".*\z'


def _captures(line: Column, pattern: str) -> Column:
    # One regex pass joins the 15 captures with NUL; lines that already hold a
    # NUL fall back to extracting each group on its own.
    template = _SEP.join(f"${i}" for i in range(1, 16))
    joined = F.split(F.regexp_replace(line, pattern, template), _SEP)
    one_by_one = F.array(*[F.regexp_extract(line, pattern, i) for i in range(1, 16)])
    return F.when(F.instr(line, _SEP) > 0, one_by_one).otherwise(joined)


def _typed(fields: Column) -> list[Column]:
    def at(i: int) -> Column:
        return fields[i]

    def counter(i: int) -> Column:
        return F.when(at(i) != "", at(i).try_cast("bigint"))

    return [
        at(0).alias("video_id"),
        at(1).alias("title"),
        R.timestamp_of(at(2)).alias("published_at"),
        at(3).alias("channel_id"),
        at(4).alias("channel_title"),
        at(5).alias("category_id"),
        R.day_of(at(6)).alias("trending_date"),
        at(7).alias("tags"),
        counter(8).alias("view_count"),
        counter(9).alias("likes"),
        counter(10).alias("dislikes"),
        counter(11).alias("comment_count"),
        at(12).alias("thumbnail_link"),
        (at(13) == "True").alias("comments_disabled"),
        (at(14) == "True").alias("ratings_disabled"),
    ]


def mark_lines(lines: DataFrame, host: str = THUMBNAIL_HOST) -> DataFrame:
    """Lines plus ``accepted``: whether the line meets the strict record rule."""
    pattern = snapshot_line_pattern(host)
    return lines.withColumn("accepted", F.coalesce(F.col("line").rlike(pattern), F.lit(False)))


def parse_snapshot_lines(lines: DataFrame, host: str = THUMBNAIL_HOST) -> DataFrame:
    """Accepted lines as typed rows; doubled quotes inside fields stay doubled.

    Lines that :func:`mark_lines` has judged already, by the same ``host``, are not judged again.
    """
    marked = lines if "accepted" in lines.columns else mark_lines(lines, host)
    fields = _captures(F.col("line"), snapshot_line_pattern(host))
    # One array for all fields: else each field would match the pattern anew.
    parsed = marked.where("accepted").select("file_name", "line_no", F.explode(F.array(fields)).alias("fields"))
    return parsed.select("file_name", "line_no", *_typed(F.col("fields")))


def rejected_lines(lines: DataFrame, host: str = THUMBNAIL_HOST) -> DataFrame:
    """Every line the strict rule rejects: headers, continuations and malformed records."""
    return mark_lines(lines, host).where(~F.col("accepted")).select("file_name", "line_no", "line")


def line_counts(lines: DataFrame, host: str = THUMBNAIL_HOST) -> DataFrame:
    """Accepted and rejected line counts per file."""
    return mark_lines(lines, host).groupBy("file_name").agg(
        F.count_if("accepted").alias("accepted_lines"),
        F.count_if(~F.col("accepted")).alias("rejected_lines"),
    )


def staged_counters(parsed: DataFrame) -> DataFrame:
    """Parsed snapshot lines as the metrics job's input; the country is the start of the file name."""
    return parsed.select(
        F.substring("file_name", 1, 2).alias("country"),
        "trending_date",
        "video_id",
        F.col("view_count").alias("views"),
        "likes",
        "dislikes",
        F.col("comment_count").alias("comments"),
        F.col("category_id").alias("category"),
        F.col("file_name").alias("source_file"),
        "line_no",
    )


def csv_lines(source_lines: DataFrame) -> DataFrame:
    """The lines of ``.csv`` files in a lines table."""
    return source_lines.where(F.col("file_name").endswith(".csv")).select("file_name", "line_no", "line")
