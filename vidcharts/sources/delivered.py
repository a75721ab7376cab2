"""Readers of delivered files: snapshot CSV files and ranked TSV exports.

Both take a root folder.  The delivery file name (``CC/YYYY-MM-DD.csv``) is
taken from a ``file_name`` partition folder when the files are laid out that
way, otherwise from the file's path below the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidcharts.functions import records as R
from vidcharts.schemas import RAW_TEXT_SCHEMA, SNAPSHOT_FIELDS
from vidcharts.sinks.storage import _hadoop_path, child_names


def _by_file_folders(spark: SparkSession, root: str) -> bool:
    """True when the files sit in ``file_name=...`` folders, read by partition discovery."""
    return any(name.startswith("file_name=") for name in child_names(spark, root))


def _reader(spark: SparkSession, root: str):
    """A reader that finds delivery files in either layout under ``root``."""
    reader = spark.read
    if not _by_file_folders(spark, root):
        reader = reader.option("recursiveFileLookup", "true")
    return reader


def _with_file_name(df: DataFrame, root: str) -> DataFrame:
    if "file_name" in df.columns:
        return df
    # Both paths as the file system spells them: absolute and with spaces encoded.
    fs, path = _hadoop_path(df.sparkSession, root)
    prefix = fs.makeQualified(path).toUri().getRawPath().rstrip("/") + "/"
    full = F.regexp_replace(F.col("_metadata.file_path"), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    name = F.when(full.startswith(prefix), F.substring(full, len(prefix) + 1, 1 << 30)).otherwise(full)
    return df.withColumn("file_name", F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))))


def _whole_number(text: Column) -> Column:
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


_CSV_OPTIONS = {
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "\u0000",  # so that only an unquoted empty field is NULL
}


def read_raw_snapshot_csv(spark: SparkSession, root: str, split_files: bool = False) -> DataFrame:
    """Snapshot CSV files as text records: header skipped, quotes decoded, multi-line fields joined.

    By default a file is parsed as a whole, so parallelism comes from the number
    of delivery files.  ``split_files=True`` reads a large file in many tasks, at
    the price of shuffling its lines; both ways give the same records of files that
    double the quotes inside their values.
    """
    if split_files:
        records = csv_records(_block_lines(spark, root)).where("record > 1")  # the first one is the header
        parsed = records.select("file_name", F.from_csv("text", ", ".join(f"{name} string" for name in RAW_TEXT_SCHEMA.names), _CSV_OPTIONS).alias("fields"))
        return parsed.select("fields.*", "file_name")
    df = _reader(spark, root).schema(RAW_TEXT_SCHEMA).options(header="true", **_CSV_OPTIONS).csv(root)
    return _with_file_name(df, root)


def _block_lines(spark: SparkSession, root: str) -> DataFrame:
    """The files' lines as ``_text``, each with its file block and a ``_tag`` that rises within it."""
    scan = _with_file_name(_reader(spark, root).option("lineSep", "\n").text(root), root)
    return scan.select("file_name", F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_tag"), F.col("value").alias("_text"))


def csv_records(lines: DataFrame) -> DataFrame:
    """Join the lines of split CSV files into records: ``file_name``, ``record`` from 1 and ``text``.

    A line starts a record if an even number of quotes stands before it in its
    file.  Quotes are counted within each block first; a table with a row for each
    block then tells whether a block starts inside a value, and how many records
    came before it.  Blank lines between records are passed over.  In a file whose
    first line ends with ``\\r\\n``, line ends within values become ``\\n``, as in
    Spark's own reader.
    """
    inside, along = Window.partitionBy("file_name", "_block").orderBy("_tag"), Window.partitionBy("file_name").orderBy("_block")
    before = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    quotes = F.length("_text") - F.length(F.replace("_text", F.lit('"'), F.lit("")))
    quoted = lines.withColumn("_quotes", quotes).withColumn("_odd", before("_quotes", inside) % 2)
    blank = F.col("_text").isin("", "\r")

    ends_with_cr = F.min_by(F.col("_text").endswith("\r"), "_tag").alias("_cr")
    blocks = quoted.groupBy("file_name", "_block").agg(ends_with_cr, F.sum("_quotes").alias("_sum"), *(F.count_if((F.col("_odd") == k) & ~blank).alias(f"_starts{k}") for k in (0, 1)))
    blocks = blocks.withColumn("_within", before("_sum", along) % 2).withColumn("_starts", F.when(F.col("_within") == 0, F.col("_starts0")).otherwise(F.col("_starts1")))
    blocks = blocks.select("file_name", "_block", "_within", before("_starts", along).alias("_earlier"), F.first("_cr").over(along).alias("_cr"))

    outside = F.col("_odd") == F.col("_within")
    numbered = quoted.join(blocks, ["file_name", "_block"]).where(~(outside & blank))
    numbered = numbered.withColumn("record", F.col("_earlier") + F.sum(outside.cast("int")).over(inside))
    parts = F.array_sort(F.collect_list(F.struct("_block", "_tag", "_text")))
    joined = numbered.groupBy("file_name", "record", "_cr").agg(F.array_join(F.transform(parts, lambda part: part["_text"]), "\n").alias("text"))
    text = F.when(F.col("_cr"), F.replace("text", F.lit("\r\n"), F.lit("\n"))).otherwise(F.col("text"))
    return joined.select("file_name", "record", F.regexp_replace(text, r"\r\z", "").alias("text"))


def type_snapshot_text(df: DataFrame) -> DataFrame:
    """Typed snapshot fields from delivered text (lenient: negatives kept, any-case flags)."""
    extra = [c for c in ("ranking",) if c in df.columns]
    return df.select(
        "file_name",
        "video_id",
        "title",
        R.timestamp_of("published_at").alias("published_at"),
        "channel_id",
        "channel_title",
        "category_id",
        R.day_of("trending_date").alias("trending_date"),
        "tags",
        _whole_number(F.col("view_count")).alias("view_count"),
        _whole_number(F.col("likes")).alias("likes"),
        _whole_number(F.col("dislikes")).alias("dislikes"),
        _whole_number(F.col("comment_count")).alias("comment_count"),
        "thumbnail_link",
        R.flag_of("comments_disabled").alias("comments_disabled"),
        R.flag_of("ratings_disabled").alias("ratings_disabled"),
        "description",
        *extra,
    )


def read_snapshots_csv(spark: SparkSession, root: str, infer: bool = False, split_files: bool = False) -> DataFrame:
    """Delivered snapshot CSV files as typed rows plus ``file_name``.

    ``split_files=True`` spreads each large file over many tasks.

    With ``infer=True`` the reader infers column types first (an extra pass
    over every file) and the result is then renamed and cast to the same
    typed schema, so both routes return the same columns.
    """
    if not infer:
        return type_snapshot_text(read_raw_snapshot_csv(spark, root, split_files))
    inferred = (
        _reader(spark, root)
        .options(header="true", multiLine="true", quote='"', escape='"', inferSchema="true",
                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(root)
    )
    data_cols = [c for c in inferred.columns if c != "file_name"][: len(RAW_TEXT_SCHEMA.fields)]
    as_text = inferred.select(
        *[F.col(c).cast("string").alias(f.name) for c, f in zip(data_cols, RAW_TEXT_SCHEMA.fields)],
        *(["file_name"] if "file_name" in inferred.columns else []),
    )
    return type_snapshot_text(_with_file_name(as_text, root))


RANKED_FIELDS = SNAPSHOT_FIELDS + ["ranking"]


def ranked_fields(lines: DataFrame) -> DataFrame:
    """Ranked TSV lines split on tab only: quotes are ordinary, spaces kept, ``\\N`` and empty are NULL."""
    parts = F.split("line", "\t")

    def field(i: int) -> Column:
        v = F.get(parts, i)
        return F.when((v != "") & (v != "\\N"), v)

    return lines.select("file_name", *[field(i).alias(n) for i, n in enumerate(RANKED_FIELDS)])


def parse_ranked_lines(lines: DataFrame) -> DataFrame:
    """Lines ``(file_name, line)`` of ranked TSV exports under the declared 16-column schema.

    Counters and ranking that are not whole numbers become NULL; flags are
    read in any case; the chart day is the date of the first ten characters.
    """
    text = ranked_fields(lines)
    ranking = F.when(F.col("ranking").rlike(r"\A-?[0-9]+\z"), F.col("ranking").try_cast("int"))
    typed = type_snapshot_text(text.withColumn("description", F.lit(None).cast("string")))
    return typed.drop("description").withColumn("ranking", ranking)


def read_ranked_typed(spark: SparkSession, root: str) -> DataFrame:
    """Ranked TSV exports under ``root``, typed by :func:`parse_ranked_lines`."""
    lines = _with_file_name(_reader(spark, root).option("lineSep", "\n").text(root), root)
    return parse_ranked_lines(lines.select("file_name", F.regexp_replace("value", r"\r$", "").alias("line")))


def read_ranked_inferred(spark: SparkSession, root: str, raw_columns: list[str] | None = None) -> DataFrame:
    """Ranked TSV exports with types inferred by the reader, named like the raw table with ranking last.

    Inference costs an extra pass over the files; prefer :func:`read_ranked_typed`.
    """
    names = list(raw_columns or (SNAPSHOT_FIELDS + ["description"]))
    names[-1] = "ranking"
    df = _reader(spark, root).options(sep="\t", lineSep="\n", header="false", inferSchema="true", quote="", nullValue="\\N").csv(root)
    data_cols = [c for c in df.columns if c != "file_name"][: len(names)]
    renamed = df.select(*[F.col(c).alias(n) for c, n in zip(data_cols, names)], *(["file_name"] if "file_name" in df.columns else []))
    if dict(renamed.dtypes).get("ranking") == "string":
        # Lines end at \n alone, as a title may hold a \r; the one before a line's end belongs to no value.
        place = F.regexp_replace("ranking", r"\r\z", "")
        renamed = renamed.withColumn("ranking", F.when(place != "", place))
        if renamed.where("ranking is not null and try_cast(ranking as int) is null").isEmpty():
            renamed = renamed.withColumn("ranking", F.col("ranking").cast("int"))
    return _with_file_name(renamed, root)


def country_of(file_name: str | Column) -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring(c, 1, 2)


def read_delivery_lines(spark: SparkSession, root: str, whole_files: bool = False) -> DataFrame:
    """Delivery files as numbered physical lines: ``(file_name, line_no, line, eol)``.

    By default the files are read as splittable text, so a large delivery
    file is spread over many tasks.  Each line keeps the block it was read
    from and its place in the scan; a per-block count table (one row per file
    block) gives each block's first line number.  ``eol`` is ``\r\n`` when
    the line ended with a carriage return, else ``\n``.

    ``whole_files=True`` reads each file as one value instead, which also
    tells a missing final line end (``eol`` empty) apart, at the price of one
    task and one in-memory value per file.
    """
    if whole_files:
        return _read_whole_file_lines(spark, root)
    lines = _block_lines(spark, root)
    blocks = lines.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_tag").alias("_first")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    # Both sides scan the same files with the same splits, so a line's tag is
    # the same on each side, and a retried task reproduces it.
    numbered = lines.join(offsets, on=["file_name", "_block"], how="inner")
    ends_with_cr = F.col("_text").endswith("\r")
    return numbered.select(
        "file_name",
        (F.col("_start") + F.col("_tag") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        F.when(ends_with_cr, F.expr("substring(_text, 1, length(_text) - 1)")).otherwise(F.col("_text")).alias("line"),
        F.when(ends_with_cr, F.lit("\r\n")).otherwise(F.lit("\n")).alias("eol"),
    )


def _read_whole_file_lines(spark: SparkSession, root: str) -> DataFrame:
    files = _with_file_name(_reader(spark, root).text(root, wholetext=True), root)
    pieces = F.split(F.col("value"), "\n")
    parts = files.select(
        "file_name", (F.size(pieces) - 1).alias("_last"), F.posexplode(pieces).alias("_i", "_text")
    )
    ends_with_cr = F.col("_text").endswith("\r")
    return parts.where(~((F.col("_i") == F.col("_last")) & (F.col("_text") == ""))).select(
        "file_name",
        (F.col("_i") + 1).cast("bigint").alias("line_no"),
        F.when(ends_with_cr, F.expr("substring(_text, 1, length(_text) - 1)")).otherwise(F.col("_text")).alias("line"),
        F.when(F.col("_i") == F.col("_last"), F.lit("")).when(ends_with_cr, F.lit("\r\n")).otherwise(F.lit("\n")).alias("eol"),
    )
