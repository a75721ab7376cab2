"""The strict line rule, on made-up delivery lines."""

from __future__ import annotations

from vidcharts.sources.lines import line_counts, parse_snapshot_lines, rejected_lines

HOST = "https://img.vidthumbs.invalid/vi/"


def record(**over):
    fields = {
        "video_id": "abcdefghijk",
        "title": 'Say ""hi"", world',
        "published_at": "2024-01-01T10:00:00Z",
        "channel_id": "UC" + "y" * 22,
        "channel_title": "Chan",
        "category_id": "22",
        "trending_date": "2024-01-02T00:00:00Z",
        "tags": "a|b",
        "view_count": "3000000000",
        "likes": "",
        "dislikes": "4",
        "comment_count": "5",
        "thumbnail_link": HOST + "abcdefghijk/default_live.jpg",
        "comments_disabled": "False",
        "ratings_disabled": "True",
    }
    fields.update(over)
    return ",".join(f'"{v}"' for v in fields.values()) + ',"first line of the description'


# Made-up lines of one delivery file.
LINES = [
    "video_id,title,publishedAt,channelId,channelTitle,categoryId,trending_date,tags,view_count,likes,"
    "dislikes,comment_count,thumbnail_link,comments_disabled,ratings_disabled,description",
    record(),
    "second line of the description",
    'last line"',
    record(video_id="abcdefghij"),
    record(category_id="100"),
    record(comments_disabled="true"),
    record(likes="-1"),
    record(thumbnail_link="https://elsewhere.invalid/vi/abcdefghijk/default.jpg"),
    record().replace('"3000000000"', "3000000000"),
    record(title="two"),
]


def test_only_whole_first_lines_are_accepted(spark):
    lines = spark.createDataFrame(
        [("XX/2024-01-02.csv", i + 1, line) for i, line in enumerate(LINES)], "file_name string, line_no bigint, line string"
    )
    accepted = parse_snapshot_lines(lines).orderBy("line_no").collect()
    assert [r.line_no for r in accepted] == [2, 11]
    first = accepted[0]
    assert first.title == 'Say ""hi"", world'
    assert first.view_count == 3000000000 and first.likes is None
    assert first.comments_disabled is False and first.ratings_disabled is True
    assert str(first.trending_date) == "2024-01-02"
    rejected = {r.line_no for r in rejected_lines(lines).collect()}
    assert rejected == set(range(1, len(LINES) + 1)) - {2, 11}
    counts = line_counts(lines).first()
    assert (counts.accepted_lines, counts.rejected_lines) == (2, len(LINES) - 2)


def test_line_with_a_nul_character_still_parses(spark):
    line = record(title="a\u0000b")
    lines = spark.createDataFrame([("f.csv", 1, line)], "file_name string, line_no bigint, line string")
    row = parse_snapshot_lines(lines).first()
    assert row.title == "a\u0000b" and row.channel_title == "Chan"


def test_the_pattern_judges_a_line_once_and_takes_all_fields_at_once(spark):
    lines = spark.createDataFrame([("f.csv", 1, record(), True)], "file_name string, line_no bigint, line string, accepted boolean")
    uses = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count('",".*')
    assert uses(parse_snapshot_lines(lines.drop("accepted"))) - uses(parse_snapshot_lines(lines)) == 1
    assert uses(parse_snapshot_lines(lines)) == 1 + 15  # the latter only for lines that hold a NUL
    assert parse_snapshot_lines(lines).count() == 1
