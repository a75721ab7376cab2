"""Independent SQL statements of what the jobs in :mod:`vidcharts.plans.jobs` return.

Each constant is a DuckDB query over views named ``trend_rows``,
``chart_places`` and ``source_lines``.  They are written the plain way
(window functions, full-list folds, ``count(DISTINCT ...)``) rather than the
shape the Spark jobs take, so the test suite can compare the two.
"""

from __future__ import annotations

# The record rule for a raw row of trend_rows.
VALID_ROW = r"""
    coalesce(length(video_id) = 11, false)
    AND coalesce(length(channel_id) = 24, false)
    AND coalesce(regexp_full_match(category_id, '[0-9]{1,2}'), false)
    AND coalesce(length(published_at) = 20 AND length(trending_date) = 20, false)
    AND coalesce(regexp_full_match(substr(trending_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
    AND TRY_CAST(substr(trending_date, 1, 10) AS DATE) IS NOT NULL
    AND coalesce(regexp_full_match(view_count, '[0-9]*'), false)
    AND coalesce(regexp_full_match(likes, '[0-9]*'), false)
    AND coalesce(regexp_full_match(dislikes, '[0-9]*'), false)
    AND coalesce(regexp_full_match(comment_count, '[0-9]*'), false)
    AND coalesce(regexp_full_match(thumbnail_link, '(?s)https://img\.vidthumbs\.invalid/vi/.{11}/default(_live)?\.jpg'), false)
    AND coalesce(comments_disabled IN ('True', 'False') AND ratings_disabled IN ('True', 'False'), false)
"""


def _counter(name: str) -> str:
    return f"CASE WHEN regexp_full_match({name}, '[0-9]+') THEN TRY_CAST({name} AS BIGINT) END"


def _day(name: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(substr({name}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST(substr({name}, 1, 10) AS DATE) END"
    )


STAGED_CTE = f"""
staged AS (
    SELECT country, {_day('trending_date')} AS trending_date, video_id,
           {_counter('view_count')} AS views, {_counter('likes')} AS likes,
           {_counter('dislikes')} AS dislikes, {_counter('comment_count')} AS comments,
           category_id AS category, source_file, line_no
    FROM trend_rows
    WHERE {VALID_ROW}
)"""

WINNERS_CTE = """
winners AS (
    SELECT country, video_id, trending_date, views, likes, dislikes, comments, category
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY country, video_id, trending_date
            ORDER BY views DESC NULLS LAST, likes DESC NULLS LAST, dislikes DESC NULLS LAST,
                     comments DESC NULLS LAST, category DESC NULLS LAST) AS rn
        FROM staged)
    WHERE rn = 1
)"""

LAST_SEEN_CTE = """
last_seen AS (
    SELECT country, video_id, trending_date, views, likes, dislikes, comments, category
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY country, video_id, trending_date
            ORDER BY source_file DESC, line_no DESC, views DESC NULLS LAST, likes DESC NULLS LAST,
                     dislikes DESC NULLS LAST, comments DESC NULLS LAST, category DESC NULLS LAST) AS rn
        FROM staged)
    WHERE rn = 1
)"""


def _gt(a: str, b: str) -> str:
    return f"({a} IS NOT NULL AND ({b} IS NULL OR {a} > {b}))"


def _ge(a: str, b: str) -> str:
    return f"({b} IS NULL OR ({a} IS NOT NULL AND {a} >= {b}))"


_REPLACES = (
    f"{_gt('x.views', 'k.views')} OR ({_ge('x.views', 'k.views')} AND "
    f"({_gt('x.likes', 'k.likes')} OR {_gt('x.dislikes', 'k.dislikes')} OR {_gt('x.comments', 'k.comments')}))"
)

# Folds the whole arrival-ordered list of each key with the replace rule.
SEQUENTIAL_CTE = f"""
sequential AS (
    SELECT country, video_id, trending_date, w.views AS views, w.likes AS likes,
           w.dislikes AS dislikes, w.comments AS comments, w.category AS category
    FROM (
        SELECT country, video_id, trending_date,
               list_reduce(
                   list({{'views': views, 'likes': likes, 'dislikes': dislikes, 'comments': comments,
                          'category': category}}
                        ORDER BY source_file, line_no, views NULLS FIRST, likes NULLS FIRST,
                                 dislikes NULLS FIRST, comments NULLS FIRST, category NULLS FIRST),
                   lambda k, x: CASE WHEN {_REPLACES} THEN x ELSE k END) AS w
        FROM staged
        GROUP BY country, video_id, trending_date)
)"""

_RATIOS = """
    likes::DOUBLE / NULLIF(views, 0)::DOUBLE AS likes_to_views_ratio,
    dislikes::DOUBLE / NULLIF(views, 0)::DOUBLE AS dislikes_to_views_ratio,
    comments::DOUBLE / NULLIF(views, 0)::DOUBLE AS comments_to_views_ratio,
    likes::DOUBLE / NULLIF(dislikes, 0)::DOUBLE AS likes_to_dislikes_ratio"""

_CHART_RATIOS = """
    likes::DOUBLE / NULLIF(view_count, 0)::DOUBLE AS likes_to_views_ratio,
    dislikes::DOUBLE / NULLIF(view_count, 0)::DOUBLE AS dislikes_to_views_ratio,
    comment_count::DOUBLE / NULLIF(view_count, 0)::DOUBLE AS comments_to_views_ratio,
    likes::DOUBLE / NULLIF(dislikes, 0)::DOUBLE AS likes_to_dislikes_ratio"""

_METRICS_COLS = (
    "country, video_id, trending_date, likes_to_views_ratio, dislikes_to_views_ratio, "
    "comments_to_views_ratio, likes_to_dislikes_ratio, views, likes, dislikes, comments, category"
)

_DEFINED = (
    "likes_to_views_ratio IS NOT NULL AND dislikes_to_views_ratio IS NOT NULL "
    "AND comments_to_views_ratio IS NOT NULL AND likes_to_dislikes_ratio IS NOT NULL"
)


def _metrics_cte(source: str, name: str = "metrics") -> str:
    return f"""
{name} AS (
    SELECT {_METRICS_COLS} FROM (SELECT *, {_RATIOS} FROM {source}) WHERE {_DEFINED}
)"""


METRICS_CTE = _metrics_cte("winners")

_R_DESC = (
    "likes_to_views_ratio DESC NULLS LAST, dislikes_to_views_ratio DESC NULLS LAST, "
    "comments_to_views_ratio DESC NULLS LAST, likes_to_dislikes_ratio DESC NULLS LAST"
)


def _asc(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS LAST" for c in cols.split(","))


PROJECT_COUNTERS_SQL = f"""
SELECT country, video_id, {_day('trending_date')} AS trending_date,
       {_counter('view_count')} AS views, {_counter('likes')} AS likes,
       {_counter('dislikes')} AS dislikes, {_counter('comment_count')} AS comments,
       category_id AS category
FROM trend_rows
"""

DROP_UNTITLED_SQL = "SELECT * FROM trend_rows WHERE title IS NOT NULL"

VALIDATE_SNAPSHOT_ROWS_SQL = r"""
SELECT country, source_file, line_no, video_id, reason FROM (
    SELECT *, CASE
        WHEN NOT coalesce(length(video_id) = 11, false) THEN 'bad_video_id'
        WHEN NOT coalesce(length(channel_id) = 24, false) THEN 'bad_channel_id'
        WHEN NOT coalesce(regexp_full_match(category_id, '[0-9]{1,2}'), false) THEN 'bad_category'
        WHEN NOT (coalesce(length(published_at) = 20 AND length(trending_date) = 20, false)
                  AND coalesce(regexp_full_match(substr(trending_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
                  AND TRY_CAST(substr(trending_date, 1, 10) AS DATE) IS NOT NULL) THEN 'bad_date'
        WHEN NOT (coalesce(regexp_full_match(view_count, '[0-9]*'), false)
                  AND coalesce(regexp_full_match(likes, '[0-9]*'), false)
                  AND coalesce(regexp_full_match(dislikes, '[0-9]*'), false)
                  AND coalesce(regexp_full_match(comment_count, '[0-9]*'), false)) THEN 'bad_counter'
        WHEN NOT coalesce(regexp_full_match(thumbnail_link, '(?s)https://img\.vidthumbs\.invalid/vi/.{11}/default(_live)?\.jpg'), false)
            THEN 'bad_thumbnail'
        WHEN NOT coalesce(comments_disabled IN ('True', 'False') AND ratings_disabled IN ('True', 'False'), false)
            THEN 'bad_flag'
    END AS reason
    FROM trend_rows)
WHERE reason IS NOT NULL
"""

DROP_DESCRIPTION_SQL = """
SELECT country, source_file, line_no,
       concat_ws(chr(889), coalesce(video_id, ''), coalesce(title, ''), coalesce(published_at, ''),
                 coalesce(channel_id, ''), coalesce(channel_title, ''), coalesce(category_id, ''),
                 coalesce(trending_date, ''), coalesce(tags, ''), coalesce(view_count, ''),
                 coalesce(likes, ''), coalesce(dislikes, ''), coalesce(comment_count, ''),
                 coalesce(thumbnail_link, ''), coalesce(comments_disabled, ''),
                 coalesce(ratings_disabled, '')) AS packed
FROM trend_rows
"""

STAGE_SNAPSHOTS_SQL = f"""
WITH {STAGED_CTE}
SELECT country, trending_date, video_id, views, likes, dislikes, comments, category, source_file, line_no
FROM staged
"""

DEDUPE_MAX_COUNTERS_SQL = f"WITH {STAGED_CTE}, {WINNERS_CTE} SELECT * FROM winners"

DEDUPE_LAST_SEEN_SQL = f"WITH {STAGED_CTE}, {LAST_SEEN_CTE} SELECT * FROM last_seen"

DEDUPE_SEQUENTIAL_SQL = f"WITH {STAGED_CTE}, {SEQUENTIAL_CTE} SELECT * FROM sequential"

DEDUPE_POLICY_DIFF_SQL = f"""
WITH {STAGED_CTE}, {WINNERS_CTE}, {LAST_SEEN_CTE}, {SEQUENTIAL_CTE},
counts AS (SELECT country, video_id, trending_date, count(*) AS n FROM staged GROUP BY ALL)
SELECT m.country, m.video_id, m.trending_date, c.n AS rows,
       m.views AS max_views, m.likes AS max_likes,
       s.views AS sequential_views, s.likes AS sequential_likes,
       l.views AS last_views, l.likes AS last_likes
FROM winners m
JOIN sequential s USING (country, video_id, trending_date)
JOIN last_seen l USING (country, video_id, trending_date)
JOIN counts c USING (country, video_id, trending_date)
WHERE NOT (
    m.views IS NOT DISTINCT FROM s.views AND m.likes IS NOT DISTINCT FROM s.likes
    AND m.dislikes IS NOT DISTINCT FROM s.dislikes AND m.comments IS NOT DISTINCT FROM s.comments
    AND m.category IS NOT DISTINCT FROM s.category
    AND m.views IS NOT DISTINCT FROM l.views AND m.likes IS NOT DISTINCT FROM l.likes
    AND m.dislikes IS NOT DISTINCT FROM l.dislikes AND m.comments IS NOT DISTINCT FROM l.comments
    AND m.category IS NOT DISTINCT FROM l.category)
"""

ENGAGEMENT_RATIOS_SQL = f"""
SELECT country, video_id, trending_date, ranking, {_CHART_RATIOS}
FROM chart_places
"""

KEEP_FINITE_RATIOS_SQL = f"SELECT * FROM ({ENGAGEMENT_RATIOS_SQL}) WHERE {_DEFINED}"

ENGAGEMENT_METRICS_SQL = f"WITH {STAGED_CTE}, {WINNERS_CTE}, {METRICS_CTE} SELECT * FROM metrics"

ENGAGEMENT_METRICS_LAST_SEEN_SQL = (
    f"WITH {STAGED_CTE}, {LAST_SEEN_CTE}, {_metrics_cte('last_seen')} SELECT * FROM metrics"
)

_REPORT_COLS = "ranking, title, " + _METRICS_COLS

ENGAGEMENT_REPORT_SQL = f"""
WITH {STAGED_CTE}, {WINNERS_CTE}, {METRICS_CTE},
joined AS (
    SELECT c.ranking, c.title, m.*
    FROM metrics m JOIN chart_places c USING (country, video_id, trending_date))
SELECT CAST(row_number() OVER (ORDER BY {_R_DESC},
           {_asc('ranking, title, country, video_id, trending_date, views, likes, dislikes, comments, category')}) AS BIGINT)
       AS report_position, {_REPORT_COLS}
FROM joined
"""

VIEWS_REPORT_SQL = f"""
WITH {STAGED_CTE}, {WINNERS_CTE}, {METRICS_CTE},
joined AS (
    SELECT c.ranking, c.title, m.*
    FROM metrics m JOIN chart_places c USING (country, video_id, trending_date))
SELECT CAST(row_number() OVER (ORDER BY views DESC NULLS LAST, {_R_DESC},
           {_asc('ranking, title, country, video_id, trending_date, likes, dislikes, comments, category')}) AS BIGINT)
       AS report_position, {_REPORT_COLS}
FROM joined
"""

TOP_ENGAGEMENT_ROWS_SQL = f"SELECT * FROM ({ENGAGEMENT_REPORT_SQL}) WHERE report_position <= 20"

ENGAGEMENT_REPORT_NOTEBOOK_SQL = f"""
WITH typed AS (
    SELECT country, video_id, title, {_day('trending_date')} AS trending_date,
           {_counter('view_count')} AS views, {_counter('likes')} AS likes,
           {_counter('dislikes')} AS dislikes, {_counter('comment_count')} AS comments
    FROM trend_rows WHERE title IS NOT NULL),
rated AS (SELECT country, video_id, title, trending_date, {_RATIOS} FROM typed),
joined AS (
    SELECT r.*, c.ranking
    FROM rated r JOIN chart_places c
      ON r.country = c.country AND r.video_id = c.video_id AND r.trending_date = c.trending_date)
SELECT CAST(row_number() OVER (ORDER BY {_R_DESC},
           {_asc('country, video_id, title, trending_date, ranking')}) AS BIGINT) AS report_position,
       country, video_id, title, trending_date, likes_to_views_ratio, dislikes_to_views_ratio,
       comments_to_views_ratio, likes_to_dislikes_ratio, ranking
FROM joined
"""

ENGAGEMENT_REPORT_SQL_SQL = f"""
WITH rated AS (SELECT country, video_id, title, trending_date, {_CHART_RATIOS} FROM chart_places)
SELECT CAST(row_number() OVER (ORDER BY {_R_DESC}, {_asc('country, video_id, title, trending_date')}) AS BIGINT)
       AS report_position, *
FROM rated
"""

UNRANKED_METRICS_KEYS_SQL = f"""
WITH {STAGED_CTE}, {WINNERS_CTE}, {METRICS_CTE}
SELECT m.* FROM metrics m
WHERE NOT EXISTS (
    SELECT 1 FROM chart_places c
    WHERE c.country = m.country AND c.video_id = m.video_id AND c.trending_date = m.trending_date)
"""

SORT_METRICS_BY_KEY_SQL = f"""
WITH {STAGED_CTE}, {WINNERS_CTE}, {METRICS_CTE}
SELECT CAST(row_number() OVER (ORDER BY country, trending_date, video_id, {_R_DESC}) AS BIGINT) AS metrics_position, *
FROM metrics
"""

INGEST_AUDIT_SQL = f"""
WITH {STAGED_CTE}, {WINNERS_CTE},
read AS (
    SELECT country, count(*) AS rows_read, count(*) FILTER (WHERE {VALID_ROW}) AS rows_parsed
    FROM trend_rows GROUP BY country),
keys AS (
    SELECT country, count(*) AS groups,
           count(*) FILTER (WHERE coalesce(views, 0) = 0 OR coalesce(dislikes, 0) = 0
                              OR likes IS NULL OR comments IS NULL) AS groups_non_finite
    FROM winners GROUP BY country)
SELECT r.country, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_parsed AS BIGINT) AS rows_parsed,
       CAST(coalesce(groups, 0) AS BIGINT) AS groups, CAST(coalesce(groups_non_finite, 0) AS BIGINT) AS groups_non_finite
FROM read r LEFT JOIN keys k USING (country)
"""

FILTER_TOP_RANKED_SQL = """
SELECT country, trending_date, ranking, video_id, channel_id, channel_title, category_id
FROM chart_places WHERE ranking <= 50
"""

CHANNEL_CATEGORY_DIVERSITY_SQL = """
SELECT country, channel_id, channel_title, CAST(count(DISTINCT category_id) AS BIGINT) AS distinct_category_count
FROM chart_places GROUP BY country, channel_id, channel_title
"""

CHANNEL_DAILY_TOP_COUNT_SQL = """
SELECT country, channel_id, trending_date, CAST(count(*) AS BIGINT) AS top_videos_count
FROM chart_places WHERE ranking <= 50 GROUP BY country, channel_id, trending_date
"""

CHANNEL_TOTAL_TOP_COUNT_SQL = """
SELECT country, channel_id, CAST(count(*) AS BIGINT) AS top_videos_count
FROM chart_places WHERE ranking <= 50 GROUP BY country, channel_id
"""

CHANNEL_DAILY_REPORT_SQL = f"""
WITH d AS ({CHANNEL_CATEGORY_DIVERSITY_SQL}), t AS ({CHANNEL_DAILY_TOP_COUNT_SQL}),
joined AS (
    SELECT t.trending_date, t.country, t.channel_id, d.channel_title, d.distinct_category_count, t.top_videos_count
    FROM t JOIN d ON t.country = d.country AND t.channel_id = d.channel_id)
SELECT CAST(row_number() OVER (ORDER BY top_videos_count DESC,
           {_asc('trending_date, country, channel_id, channel_title, distinct_category_count')}) AS BIGINT)
       AS report_position, *
FROM joined
"""

CHANNEL_TOTAL_REPORT_SQL = f"""
WITH d AS ({CHANNEL_CATEGORY_DIVERSITY_SQL}), t AS ({CHANNEL_TOTAL_TOP_COUNT_SQL}),
joined AS (
    SELECT t.country, t.channel_id, d.channel_title, d.distinct_category_count, t.top_videos_count
    FROM t JOIN d ON t.country = d.country AND t.channel_id = d.channel_id)
SELECT CAST(row_number() OVER (ORDER BY top_videos_count DESC,
           {_asc('country, channel_id, channel_title, distinct_category_count')}) AS BIGINT)
       AS report_position, *
FROM joined
"""

EXPORT_CHANNEL_TOTAL_REPORT_SQL = CHANNEL_TOTAL_REPORT_SQL

CHANNEL_TITLE_VARIANTS_SQL = """
SELECT country, channel_id, CAST(count(DISTINCT channel_title) AS BIGINT) AS titles,
       min(trending_date) AS first_day, max(trending_date) AS last_day, CAST(count(*) AS BIGINT) AS rows
FROM chart_places GROUP BY country, channel_id
HAVING count(DISTINCT channel_title) > 1
"""

DAILY_LEADERBOARD_SQL = f"""
WITH {STAGED_CTE}
SELECT country, trending_date,
       CAST(row_number() OVER (PARTITION BY country, trending_date
            ORDER BY views DESC NULLS LAST, likes DESC NULLS LAST, video_id ASC NULLS LAST,
                     category ASC NULLS LAST) AS BIGINT) AS position,
       views, likes, video_id, category
FROM staged
"""

DAILY_TOP_VIDEOS_SQL = f"SELECT * FROM ({DAILY_LEADERBOARD_SQL}) WHERE position <= 10"

WRITE_LEADERBOARD_TEXT_SQL = f"""
SELECT country, trending_date, position AS line_in_day, views, likes, video_id, category
FROM ({DAILY_LEADERBOARD_SQL})
"""

SORT_BY_VIEWS_LIKES_ASC_SQL = f"""
WITH {STAGED_CTE}
SELECT CAST(row_number() OVER (ORDER BY views ASC NULLS FIRST, likes ASC NULLS FIRST, video_id) AS BIGINT)
       AS position, video_id, views, likes
FROM staged
"""

ASSIGN_CHART_RANK_SQL = f"""
WITH dated AS (
    SELECT *, {_day('trending_date')} AS day FROM trend_rows)
SELECT country, day AS trending_date,
       CAST(row_number() OVER (PARTITION BY country, day
            ORDER BY source_file, line_no, {_asc('video_id, title, channel_id, channel_title, category_id')}) AS INTEGER)
       AS ranking,
       video_id, title, channel_id, channel_title, category_id
FROM dated WHERE day IS NOT NULL
"""

DELIVERY_AUDIT_SQL = f"""
WITH flagged AS (
    SELECT *, {VALID_ROW} AS ok,
           coalesce({_day('trending_date')}
                    < TRY_CAST(regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE), false) AS late
    FROM trend_rows)
SELECT country, source_file,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS valid_rows,
       CAST(count(*) - count(DISTINCT (video_id, title, published_at, channel_id, channel_title, category_id,
                                       trending_date, tags, view_count, likes, dislikes, comment_count,
                                       thumbnail_link, comments_disabled, ratings_disabled, description, line_no))
            AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
       CAST(count(DISTINCT (video_id, trending_date)) AS BIGINT) AS distinct_keys
FROM flagged GROUP BY country, source_file
"""

LATE_ARRIVALS_REPORT_SQL = f"""
WITH d AS (
    SELECT country, video_id,
           date_diff('day', {_day('trending_date')},
                     TRY_CAST(regexp_extract(source_file, '^[A-Z]{{2}}/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.csv$', 1) AS DATE))
           AS delay_days
    FROM trend_rows)
SELECT country, CAST(delay_days AS INTEGER) AS delay_days, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT video_id) AS BIGINT) AS videos
FROM d WHERE delay_days IS NOT NULL GROUP BY country, delay_days
"""

CHART_INTEGRITY_CHECK_SQL = """
WITH days AS (
    SELECT country, trending_date, count(*) AS rows, max(ranking) AS max_ranking,
           count(*) FILTER (WHERE ranking IS NULL) AS null_rankings
    FROM chart_places GROUP BY ALL),
rv AS (
    SELECT country, trending_date, count(*) FILTER (WHERE n > 1) AS repeated_videos
    FROM (SELECT country, trending_date, video_id, count(*) AS n FROM chart_places GROUP BY ALL) GROUP BY ALL),
rp AS (
    SELECT country, trending_date, count(*) FILTER (WHERE n > 1 AND ranking IS NOT NULL) AS repeated_places
    FROM (SELECT country, trending_date, ranking, count(*) AS n FROM chart_places GROUP BY ALL) GROUP BY ALL),
held AS (
    SELECT d.country, d.trending_date,
           (SELECT count(*) FROM range(1, coalesce(d.max_ranking, 0) + 1) r(i)
             WHERE NOT EXISTS (SELECT 1 FROM chart_places c WHERE c.country = d.country
                               AND c.trending_date = d.trending_date AND c.ranking = r.i)) AS missing_places
    FROM days d)
SELECT d.country, d.trending_date, CAST(d.rows AS BIGINT) AS rows, CAST(d.max_ranking AS INTEGER) AS max_ranking,
       CAST(d.null_rankings AS BIGINT) AS null_rankings, CAST(rv.repeated_videos AS BIGINT) AS repeated_videos,
       CAST(rp.repeated_places AS BIGINT) AS repeated_places, CAST(h.missing_places AS BIGINT) AS missing_places
FROM days d JOIN rv USING (country, trending_date) JOIN rp USING (country, trending_date)
JOIN held h USING (country, trending_date)
"""

VIDEO_TRENDING_RUNS_SQL = """
WITH last_pick AS (
    SELECT country, video_id, channel_id FROM (
        SELECT country, video_id, channel_id, row_number() OVER (
            PARTITION BY country, video_id
            ORDER BY trending_date DESC, ranking ASC NULLS LAST, channel_id ASC NULLS LAST) AS rn
        FROM chart_places)
    WHERE rn = 1)
SELECT c.country, c.video_id, any_value(p.channel_id) AS channel_id,
       CAST(count(DISTINCT c.trending_date) AS BIGINT) AS chart_days,
       CAST(count(*) AS BIGINT) AS appearances,
       CAST(min(c.ranking) AS INTEGER) AS best_ranking,
       min(c.trending_date) AS first_day, max(c.trending_date) AS last_day,
       CAST(count(DISTINCT c.trending_date) FILTER (WHERE c.ranking <= 50) AS BIGINT) AS top50_days
FROM chart_places c JOIN last_pick p ON c.country = p.country AND c.video_id = p.video_id
GROUP BY c.country, c.video_id
"""

CROSS_COUNTRY_VIDEOS_SQL = """
SELECT video_id, CAST(count(DISTINCT country) AS BIGINT) AS countries,
       CAST(count(DISTINCT (country, trending_date)) AS BIGINT) AS chart_days,
       min(trending_date) AS first_day,
       arg_min(country, (trending_date, country)) AS first_country
FROM chart_places GROUP BY video_id
HAVING count(DISTINCT country) >= 2
"""

RANKED_DUPLICATE_KEYS_SQL = """
SELECT country, video_id, trending_date, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT ranking) AS BIGINT) AS places, CAST(min(ranking) AS INTEGER) AS best_ranking
FROM chart_places GROUP BY country, video_id, trending_date HAVING count(*) > 1
"""

REGISTER_CHART_TABLES_SQL = "SELECT * FROM chart_places"

UPSERT_DAILY_SNAPSHOTS_SQL = DEDUPE_MAX_COUNTERS_SQL

REGISTER_SQL_VIEWS_SQL = CHANNEL_TOTAL_REPORT_SQL

# The strict line rule in RE2 syntax, with the same 15 capture groups.
_LINE_RULE = (
    r'(?s)\A"(.{11})","(.*)","(.{20})","(.{24})","(.*?)","([0-9]{1,2})","(.{20})","(.*?)",'
    r'"([0-9]*)","([0-9]*)","([0-9]*)","([0-9]*)",'
    r'"(https://img\.vidthumbs\.invalid/vi/.{11}/default(?:_live)?\.jpg)","(True|False)","(True|False)",".*\z'
)


_LINE_FIELDS = (
    "video_id", "title", "published_at", "channel_id", "channel_title", "category_id", "trending_date",
    "tags", "view_count", "likes", "dislikes", "comment_count", "thumbnail_link", "comments_disabled",
    "ratings_disabled",
)
_LINE_NAMES = "[" + ", ".join(f"'{n}'" for n in _LINE_FIELDS) + "]"

PARSE_SNAPSHOT_LINES_SQL = f"""
WITH m AS (
    SELECT file_name, line_no, regexp_extract(line, '{_LINE_RULE}', {_LINE_NAMES}) AS g
    FROM source_lines
    WHERE file_name LIKE '%.csv' AND regexp_matches(line, '{_LINE_RULE}'))
SELECT file_name, line_no, g.video_id, g.title,
       strptime(g.published_at, '%Y-%m-%dT%H:%M:%SZ') AS published_at,
       g.channel_id, g.channel_title, g.category_id,
       TRY_CAST(substr(g.trending_date, 1, 10) AS DATE) AS trending_date, g.tags,
       TRY_CAST(NULLIF(g.view_count, '') AS BIGINT) AS view_count, TRY_CAST(NULLIF(g.likes, '') AS BIGINT) AS likes,
       TRY_CAST(NULLIF(g.dislikes, '') AS BIGINT) AS dislikes,
       TRY_CAST(NULLIF(g.comment_count, '') AS BIGINT) AS comment_count,
       g.thumbnail_link, g.comments_disabled = 'True' AS comments_disabled,
       g.ratings_disabled = 'True' AS ratings_disabled
FROM m
"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT file_name, line_no, line FROM source_lines
WHERE file_name LIKE '%.csv' AND NOT regexp_matches(line, '{_LINE_RULE}')
"""


def _tsv(i: int) -> str:
    return f"NULLIF(NULLIF(string_split(line, chr(9))[{i}], ''), '\\N')"


def _whole(expr: str, kind: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS {kind}) END"


def _flag(expr: str) -> str:
    return f"CASE lower({expr}) WHEN 'true' THEN true WHEN 'false' THEN false END"


READ_RANKED_TYPED_SQL = f"""
SELECT file_name, {_tsv(1)} AS video_id, {_tsv(2)} AS title,
       TRY_STRPTIME({_tsv(3)}, '%Y-%m-%dT%H:%M:%SZ') AS published_at,
       {_tsv(4)} AS channel_id, {_tsv(5)} AS channel_title, {_tsv(6)} AS category_id,
       {_day(_tsv(7))} AS trending_date, {_tsv(8)} AS tags,
       {_whole(_tsv(9))} AS view_count, {_whole(_tsv(10))} AS likes, {_whole(_tsv(11))} AS dislikes,
       {_whole(_tsv(12))} AS comment_count, {_tsv(13)} AS thumbnail_link,
       {_flag(_tsv(14))} AS comments_disabled, {_flag(_tsv(15))} AS ratings_disabled,
       {_whole(_tsv(16), 'INTEGER')} AS ranking
FROM source_lines WHERE file_name LIKE '%.tsv'
"""

CHANNEL_TITLE_HISTORY_SQL = """
SELECT country, channel_id, channel_title, min(trending_date) AS first_day, max(trending_date) AS last_day,
       CAST(count(*) AS BIGINT) AS rows
FROM chart_places GROUP BY country, channel_id, channel_title
"""

CATEGORY_DAILY_SHARE_SQL = """
WITH c AS (
    SELECT country, trending_date, category_id, CAST(count(*) AS BIGINT) AS top_places
    FROM chart_places WHERE ranking <= 50 GROUP BY ALL)
SELECT *, top_places / sum(top_places) OVER (PARTITION BY country, trending_date) AS share FROM c
"""

ENGAGEMENT_TREND_SQL = f"""
WITH {STAGED_CTE}, {WINNERS_CTE}, {METRICS_CTE},
s AS (
    SELECT country, video_id, CAST(count(*) AS BIGINT) AS days, min(trending_date) AS first_day,
           max(trending_date) AS last_day,
           arg_min(likes_to_views_ratio, trending_date) AS first_ratio,
           arg_max(likes_to_views_ratio, trending_date) AS last_ratio
    FROM metrics GROUP BY country, video_id)
SELECT *, last_ratio - first_ratio AS ratio_change FROM s
"""

RANK_MOVEMENT_SQL = """
WITH d AS (
    SELECT country, video_id, trending_date, CAST(min(ranking) AS INTEGER) AS ranking
    FROM chart_places GROUP BY ALL)
SELECT *,
       lag(trending_date) OVER w AS previous_day,
       lag(ranking) OVER w AS previous_ranking,
       CAST(lag(ranking) OVER w - ranking AS INTEGER) AS change
FROM d
WINDOW w AS (PARTITION BY country, video_id ORDER BY trending_date)
"""

CHANNEL_REACH_BY_COUNTRY_SQL = """
WITH c AS (
    SELECT channel_id, country, CAST(count(*) FILTER (WHERE ranking <= 50) AS BIGINT) AS top_places,
           CAST(count(*) AS BIGINT) AS rows
    FROM chart_places WHERE channel_id IS NOT NULL GROUP BY channel_id, country),
w AS (
    SELECT *, CAST(count(*) OVER (PARTITION BY channel_id) AS BIGINT) AS countries,
           top_places / NULLIF(sum(top_places) OVER (PARTITION BY channel_id), 0) AS share
    FROM c)
SELECT channel_id, country, countries, rows, top_places, share FROM w WHERE countries >= 2
"""

DELIVERED_FILES_TO_REPORTS_SQL = f"""
WITH snapshots AS ({PARSE_SNAPSHOT_LINES_SQL}), chart AS ({READ_RANKED_TYPED_SQL}),
staged AS (
    SELECT substr(file_name, 1, 2) AS country, trending_date, video_id, view_count AS views, likes, dislikes,
           comment_count AS comments, category_id AS category
    FROM snapshots),
{WINNERS_CTE}, {METRICS_CTE},
joined AS (
    SELECT c.ranking, c.title, m.*
    FROM metrics m JOIN chart c
      ON m.country = substr(c.file_name, 1, 2) AND m.video_id = c.video_id AND m.trending_date = c.trending_date)
SELECT country,
       CAST(row_number() OVER (PARTITION BY country ORDER BY {_R_DESC},
           {_asc('ranking, title, video_id, trending_date, views, likes, dislikes, comments, category')}) AS BIGINT)
       AS report_position,
       ranking, title, video_id, trending_date, likes_to_views_ratio, dislikes_to_views_ratio,
       comments_to_views_ratio, likes_to_dislikes_ratio, views, likes, dislikes, comments, category
FROM joined
"""

TRENDING_TAGS_BY_MONTH_SQL = """
WITH places AS (
    SELECT country, CAST(date_trunc('month', trending_date) AS DATE) AS month, video_id, channel_id, ranking, tags
    FROM chart_places),
tagged AS (
    SELECT * EXCLUDE (part), trim(replace(lower(part), '"', '')) AS tag
    FROM (SELECT * EXCLUDE (tags), unnest(string_split(tags, '|')) AS part FROM places)),
charting AS (SELECT country, month, count(DISTINCT video_id) AS n FROM places GROUP BY ALL)
SELECT country, month, tag, count(DISTINCT video_id) AS videos, count(DISTINCT channel_id) AS channels,
       count(DISTINCT video_id) FILTER (WHERE ranking <= 50) AS top50_videos, count(DISTINCT video_id) / any_value(n) AS video_share
FROM tagged JOIN charting USING (country, month)
WHERE tag NOT IN ('', '[none]')
GROUP BY country, month, tag
"""

RELATED_TAGS_SQL = """
WITH tagged AS (
    SELECT DISTINCT video_id, trim(replace(lower(part), '"', '')) AS tag
    FROM (SELECT video_id, unnest(string_split(tags, '|')) AS part FROM chart_places)
    WHERE trim(replace(lower(part), '"', '')) NOT IN ('', '[none]')),
used AS (SELECT tag, count(*) AS n FROM tagged GROUP BY tag),
pairs AS (
    SELECT a.tag, b.tag AS related_tag, count(*) AS videos_together
    FROM tagged a JOIN tagged b ON a.video_id = b.video_id AND a.tag <> b.tag GROUP BY ALL),
scored AS (
    SELECT p.*, videos_together / (a.n + b.n - videos_together) AS similarity
    FROM pairs p JOIN used a ON p.tag = a.tag JOIN used b ON p.related_tag = b.tag)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, videos_together DESC, related_tag) AS position,
       related_tag, videos_together, similarity
FROM scored
QUALIFY position <= 10
"""

CHART_SPREAD_BETWEEN_COUNTRIES_SQL = """
WITH firsts AS (SELECT country, video_id, min(trending_date) AS day FROM chart_places GROUP BY ALL),
charted AS (SELECT country, count(*) AS n FROM firsts GROUP BY country),
shared AS (
    SELECT a.country AS f, b.country AS t, b.day - a.day AS lead
    FROM firsts a JOIN firsts b ON a.video_id = b.video_id AND a.country <> b.country)
SELECT a.country AS from_country, b.country AS to_country, count(lead) AS shared_videos,
       count(lead) / any_value(a.n) AS shared_fraction, count(*) FILTER (WHERE lead > 0) AS led_videos,
       median(lead) FILTER (WHERE lead > 0) AS median_lead_days
FROM charted a JOIN charted b ON a.country <> b.country
LEFT JOIN shared ON f = a.country AND t = b.country
GROUP BY a.country, b.country
"""

PLACE_ENGAGEMENT_CORRELATION_SQL = f"""
WITH ratios AS (SELECT country, video_id, trending_date, ranking, {_CHART_RATIOS} FROM chart_places WHERE ranking IS NOT NULL),
rows AS (
    SELECT DISTINCT country, video_id, trending_date, CAST(date_trunc('month', trending_date) AS DATE) AS month, ranking, measure, ratio
    FROM (UNPIVOT ratios ON likes_to_views_ratio, dislikes_to_views_ratio, comments_to_views_ratio, likes_to_dislikes_ratio
          INTO NAME measure VALUE ratio)),
placed AS (
    SELECT *,
           rank() OVER (PARTITION BY country, month, measure ORDER BY ranking)
               + (count(*) OVER (PARTITION BY country, month, measure, ranking) - 1) / 2 AS x,
           rank() OVER (PARTITION BY country, month, measure ORDER BY ratio)
               + (count(*) OVER (PARTITION BY country, month, measure, ratio) - 1) / 2 AS y
    FROM rows)
SELECT country, month, measure, count(*) AS places,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 6) END AS correlation
FROM placed GROUP BY country, month, measure
"""

# The winner of every key after each of its files, beside the one before.
METRICS_CHANGES_SQL = f"""
WITH {STAGED_CTE},
files AS (SELECT DISTINCT country, video_id, trending_date, source_file FROM staged),
best AS (
    SELECT f.*, s.* EXCLUDE (country, video_id, trending_date, source_file, line_no)
    FROM files f JOIN staged s ON f.country = s.country AND f.video_id = s.video_id
        AND f.trending_date = s.trending_date AND s.source_file <= f.source_file
    QUALIFY row_number() OVER (
        PARTITION BY f.country, f.video_id, f.trending_date, f.source_file
        ORDER BY views DESC NULLS LAST, likes DESC NULLS LAST, dislikes DESC NULLS LAST,
                 comments DESC NULLS LAST, category DESC NULLS LAST) = 1),
marked AS (
    SELECT *, coalesce(views > 0 AND dislikes > 0 AND likes IS NOT NULL AND comments IS NOT NULL, false) AS has,
           concat_ws(',', views, likes, dislikes, comments, category) AS counters
    FROM best),
steps AS (
    SELECT *, coalesce(lag(has) OVER w, false) AS had, lag(counters) OVER w AS earlier
    FROM marked WINDOW w AS (PARTITION BY country, video_id, trending_date ORDER BY source_file))
SELECT country, source_file, video_id, trending_date,
       CASE WHEN NOT had THEN 'added' WHEN NOT has THEN 'removed' ELSE 'changed' END AS change,
       views, likes, dislikes, comments, category
FROM steps WHERE has <> had OR (has AND counters <> earlier)
"""
