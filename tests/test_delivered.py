"""Readers of delivered CSV and TSV files, on made-up files written by the test."""

from __future__ import annotations

import os

from vidcharts.plans.ingest import ingest_snapshot_files
from vidcharts.sources.delivered import read_ranked_inferred, read_ranked_typed, read_snapshots_csv

HEADER = (
    "video_id,title,publishedAt,channelId,channelTitle,categoryId,trending_date,tags,view_count,likes,"
    "dislikes,comment_count,thumbnail_link,comments_disabled,ratings_disabled,description"
)
THUMB = "https://img.vidthumbs.invalid/vi/abcdefghijk/default.jpg"


def q(v: str) -> str:
    return '"' + v.replace('"', '""') + '"'


def rec(vid="abcdefghijk", title="T", cat="10", views="1", flag="False", desc="d", quote_views=True):
    vals = [vid, title, "2024-01-01T10:00:00Z", "UC" + "z" * 22, "Chan", cat, "2024-01-02T00:00:00Z", "a|b"]
    out = [q(v) for v in vals]
    out.append(q(views) if quote_views else views)
    out += [q("2"), q("1"), q("0"), q(THUMB), q(flag), q("False"), q(desc)]
    return ",".join(out)


def write(tmp_path, rel, text):
    path = os.path.join(tmp_path, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_csv_reader_handles_quotes_line_breaks_and_dirty_values(spark, tmp_path):
    # Made-up delivery file: every record below exercises one kind of dirt.
    records = [
        rec(desc="one\r\ntwo, with commas"),
        rec(title='Say "hi", all'),
        rec(title="line\nbreak"),
        rec(views="42", quote_views=False),
        rec(vid="abcdefghij"),
        rec(cat="100"),
        rec(flag="true"),
        rec(views="-7"),
        rec(views=""),
        rec(views="3000000000"),
    ]
    write(str(tmp_path), "XX/2024-01-02.csv", HEADER + "\r\n" + "\r\n".join(records) + "\r\n")
    rows = read_snapshots_csv(spark, str(tmp_path)).collect()
    assert len(rows) == len(records)
    assert {r.file_name for r in rows} == {"XX/2024-01-02.csv"}
    by_title = {r.title: r for r in rows}
    assert 'Say "hi", all' in by_title and "line\nbreak" in by_title
    assert rows[0].description.replace("\r\n", "\n") == "one\ntwo, with commas"
    views = sorted(r.view_count for r in rows if r.view_count is not None)
    assert views[0] == -7 and views[-1] == 3000000000 and 42 in views
    assert sum(r.view_count is None for r in rows) == 1
    assert any(r.comments_disabled is True for r in rows)

    result = ingest_snapshot_files(spark, str(tmp_path), str(tmp_path / "out"))
    reasons = sorted(r.reason for r in result.quarantine.collect())
    assert reasons == ["bad_category", "bad_counter", "bad_flag", "bad_video_id"]
    assert result.snapshots.count() == len(records) - 4
    assert {r.country for r in result.snapshots.collect()} == {"XX"}
    counts = result.counts.first()
    assert (counts.accepted_records, counts.rejected_records) == (len(records) - 4, 4)


def test_tsv_reader_splits_on_tab_only(spark, tmp_path):
    base = ["abcdefghijk", "title", "2024-01-01T10:00:00Z", "UC" + "z" * 22, "Chan", "10",
            "2024-01-02T00:00:00Z", "a|b", "10", "2", "1", "0", THUMB, "False", "TRUE", "7"]

    def line(**over):
        vals = list(base)
        for i, v in over.items():
            vals[int(i[1:])] = v
        return "\t".join(vals)

    lines = [
        line(f1='"opens a quote'),
        line(f1="  edge spaces  "),
        line(f7="\\N"),
        "\t".join(base[:9]),
        line(f15="x1"),
    ]
    write(str(tmp_path), "XX/2024-01-02.tsv", "\n".join(lines) + "\n")
    rows = read_ranked_typed(spark, str(tmp_path)).collect()
    assert len(rows) == 5
    assert rows[0].title == '"opens a quote' and rows[0].channel_title == "Chan" and rows[0].ranking == 7
    assert rows[1].title == "  edge spaces  "
    assert rows[2].tags is None
    assert rows[3].view_count == 10 and rows[3].likes is None and rows[3].ranking is None
    assert rows[4].ranking is None
    assert rows[0].ratings_disabled is True


def test_delivery_lines_are_numbered_with_their_line_ends(spark, tmp_path):
    from pyspark.sql import functions as F

    from vidcharts.sources.delivered import read_delivery_lines
    from vidcharts.sources.lines import parse_snapshot_lines

    # Made-up files: one with CRLF line ends and a multi-line description, one LF without a final line end.
    write(str(tmp_path), "XX/2024-01-02.csv", HEADER + "\r\n" + rec(desc="a\r\nb") + "\r\n" + rec() + "\r\n")
    write(str(tmp_path), "YY/2024-01-03.csv", HEADER + "\n" + rec())
    lines = read_delivery_lines(spark, str(tmp_path), whole_files=True).orderBy("file_name", "line_no").collect()
    got = [(r.file_name, r.line_no, r.eol) for r in lines]
    assert got == [
        ("XX/2024-01-02.csv", 1, "\r\n"), ("XX/2024-01-02.csv", 2, "\r\n"), ("XX/2024-01-02.csv", 3, "\r\n"),
        ("XX/2024-01-02.csv", 4, "\r\n"), ("YY/2024-01-03.csv", 1, "\n"), ("YY/2024-01-03.csv", 2, ""),
    ]
    assert lines[2].line == 'b"'
    parsed = parse_snapshot_lines(read_delivery_lines(spark, str(tmp_path)))
    assert sorted((r.file_name, r.line_no) for r in parsed.collect()) == [
        ("XX/2024-01-02.csv", 2), ("XX/2024-01-02.csv", 4), ("YY/2024-01-03.csv", 2)
    ]
    assert parsed.where(F.col("view_count") != 1).count() == 0


def test_command_line_lists_and_runs_jobs(spark, sf0001, capsys):
    from vidcharts.__main__ import available_jobs, main

    assert "engagement_report" in available_jobs()
    assert main(["list"]) == 0
    assert "channel_total_report" in capsys.readouterr().out
    assert main(["run", "channel_total_top_count", sf0001]) == 0
    assert int(capsys.readouterr().out.strip().splitlines()[-1]) > 0


def _in_small_blocks(spark, read):
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        return read()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_a_split_csv_file_gives_the_same_records(spark, tmp_path):
    import random

    # Made-up files whose values hold line breaks, quotes and a text longer than several blocks.
    draw = random.Random(4)
    bits = ["a", ",", '"', "\n", "\r\n", "\n\n", "é", " ", '",\n"', HEADER]
    for name, end in (("XX/2024-01-02.csv", "\r\n"), ("YY/2024-01-02.csv", "\n")):
        texts = ["".join(draw.choices(bits, k=draw.randint(0, 30))) for _ in range(300)]
        texts[100] = 'line "one"\n' * 3000
        records = [rec(title=t[:20], desc=t, quote_views=draw.random() < 0.5) for t in texts]
        write(str(tmp_path), name, HEADER + end + "".join(r + end + draw.choice(["", "", end]) for r in records))
    whole = read_snapshots_csv(spark, str(tmp_path))
    split = lambda: read_snapshots_csv(spark, str(tmp_path), split_files=True)
    same = lambda rows: sorted(str(r) for r in rows)
    assert len(whole.collect()) == 600
    assert same(_in_small_blocks(spark, lambda: split().collect())) == same(whole.collect())
    assert same(split().collect()) == same(whole.collect())


def test_inferred_reader_keeps_a_title_with_a_carriage_return(spark, tmp_path):
    # Made-up chart lines; one file ends its lines with CR and LF.
    line = ["abcdefghijk", "one\rtwo", "2024-01-01T10:00:00Z", "UC" + "z" * 22, "Chan", "10", "2024-01-02T00:00:00Z", "a|b", "10", "2", "1", "0", THUMB, "False", "True"]
    write(str(tmp_path), "XX/2024-01-02.tsv", "".join("\t".join([*line, str(i)]) + "\n" for i in (1, 2)))
    write(str(tmp_path), "YY/2024-01-02.tsv", "\t".join([*line, "3"]) + "\r\n")
    rows = read_ranked_inferred(spark, str(tmp_path)).collect()
    assert sorted((r.title, r.ranking, r.view_count) for r in rows) == [("one\rtwo", i, 10) for i in (1, 2, 3)]


def test_splittable_line_reader_numbers_lines_across_blocks(spark, tmp_path):
    from vidcharts.sources.delivered import read_delivery_lines

    # Made-up file of 20,000 numbered lines with mixed line ends, read in small blocks.
    body = "".join(f"line {i}" + ("\r\n" if i % 3 == 0 else "\n") for i in range(1, 20001))
    write(str(tmp_path), "XX/2024-01-02.csv", body)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_delivery_lines(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 4
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = sorted((r.line_no, r.line, r.eol) for r in rows)
    want = [(i, f"line {i}", "\r\n" if i % 3 == 0 else "\n") for i in range(1, 20001)]
    assert got == want
