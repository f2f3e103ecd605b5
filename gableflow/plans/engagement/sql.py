"""DuckDB batch SQL equivalents of the engagement queries, used to validate their results independently."""

from gableflow.plans.sql_fragments import chi_square_tests, lenient_integer


def _csv_fields(feed: str) -> str:
    """Build a subquery that parses a feed's CSV data lines into unquoted `fields`, with empty fields as null."""
    return rf"""(
        SELECT [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
                FOR field IN regexp_extract_all(line || ',', '("(?:\\"|[^"])*"|[^,]*),', 1)] AS fields
        FROM csv_lines WHERE feed = '{feed}' AND line_no > 1 AND trim(line, ' ') <> ''
    )"""


def _parse_id(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def _parse_timestamp(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} THEN {parsed} END"
    )


def _max_time_before_batch(table: str, time: str) -> str:
    """Build a correlated subquery for the maximum `time` in batches of `table` before the outer row `delivered`."""
    return f"(SELECT max({time}) FROM {table} AS earlier WHERE earlier.batch_no < delivered.batch_no)"


def _on_time_ctes(lateness: str) -> str:
    """Build a WITH clause that selects the reactions and posts newer than their batch's watermark."""
    return f"""
    WITH {_JOINABLE_CTES}, latest AS (
        SELECT batch_no, {_max_time_before_batch("reactions", "event_time")} AS reaction,
               {_max_time_before_batch("posts", "post_time")} AS post
        FROM (SELECT batch_no FROM reactions UNION SELECT batch_no FROM posts) AS delivered
    ), watermarks AS (
        SELECT batch_no, CASE WHEN reaction IS NULL OR post IS NULL THEN '-infinity'::TIMESTAMP
                              ELSE least(reaction, post) - INTERVAL {lateness} END AS watermark
        FROM latest
    ), on_time_reactions AS (FROM reactions JOIN watermarks USING (batch_no) WHERE event_time > watermark),
    on_time_posts AS (FROM posts JOIN watermarks USING (batch_no) WHERE post_time > watermark)
    """


_INTERACTION_COLUMNS = "user_id, video_id, event, event_time"
_HOUR = "date_trunc('hour', event_time)"
_IN_FIRST_HOUR = (
    "video_id = id AND event_time BETWEEN post_time AND post_time + INTERVAL 1 HOUR"
)
_FIRST_POSTS = "(SELECT id, min(post_time) AS post_time FROM video_posts WHERE post_time IS NOT NULL GROUP BY id)"
_REACTION_COUNTS = """count(*) FILTER (event = 'Like') AS likes, count(*) FILTER (event = 'Comment') AS comments,
                      count(*) FILTER (event = 'Forward') AS forwards, count(*) AS total"""
_JOINABLE_CTES = """
reactions AS (SELECT * FROM interactions WHERE video_id IS NOT NULL AND event_time IS NOT NULL),
posts AS (SELECT * FROM video_posts WHERE id IS NOT NULL AND post_time IS NOT NULL)
"""
_PROFILES_WITH_AGE = f"""(
    SELECT id, gender, years, CASE WHEN years BETWEEN 0 AND 120 THEN years END AS plausible_years
    FROM (SELECT *, {lenient_integer("age")} AS years FROM user_profiles)
)"""
_ON_TIME_INTERACTIONS = f"""(
    SELECT *, {_HOUR} AS window_start FROM interactions AS delivered
    WHERE event_time IS NOT NULL AND (
        {_HOUR} + INTERVAL 1 HOUR <= {_max_time_before_batch("interactions", "event_time")} - INTERVAL 30 MINUTE
    ) IS NOT TRUE
)"""

RAW_PROFILES = f"""
SELECT fields[1] AS id, fields[2] AS name, fields[3] AS age, fields[4] AS gender FROM {_csv_fields("profiles")}
"""

RAW_INTERACTIONS = f"""
SELECT {_parse_id("fields[1]")} AS user_id, {_parse_id("fields[2]")} AS video_id, fields[3] AS event,
       {_parse_timestamp("fields[4]")} AS event_time,
       len(fields) <> 4 OR (fields[1] IS NOT NULL AND user_id IS NULL) OR (fields[2] IS NOT NULL AND video_id IS NULL)
           OR (fields[4] IS NOT NULL AND event_time IS NULL) AS malformed
FROM {_csv_fields("interactions")}
"""

_RAW_POSTS = f"""(
    SELECT {_parse_id("fields[1]")} AS id, fields[2] AS name, {_parse_timestamp("fields[3]")} AS post_time, len(fields) AS field_count
    FROM {_csv_fields("posts")}
)"""

ACCEPTED_POSTS = f"""
SELECT id, name, post_time FROM {_RAW_POSTS} WHERE field_count = 3 AND id IS NOT NULL AND post_time IS NOT NULL
"""

RAW_INTERACTIONS_WITH_PROFILES = f"""
SELECT {_INTERACTION_COLUMNS}, id, name, age, gender
FROM ({RAW_INTERACTIONS}) JOIN ({RAW_PROFILES}) ON user_id = {lenient_integer("id", "BIGINT")}
"""

RAW_FIRST_HOUR_PAIRS = f"""
SELECT {_INTERACTION_COLUMNS}, id, name, post_time FROM ({RAW_INTERACTIONS}) JOIN {_RAW_POSTS} ON {_IN_FIRST_HOUR}
"""

INTERACTIONS_WITH_PROFILES = f"""
SELECT {_INTERACTION_COLUMNS}, id, name, age, gender FROM interactions JOIN user_profiles ON user_id = id
"""

INTERACTION_HOURS = f"""
SELECT {_INTERACTION_COLUMNS}, {_HOUR} AS window_start, {_HOUR} + INTERVAL 1 HOUR AS window_end
FROM interactions WHERE event_time IS NOT NULL
"""

HOURLY_COUNTS = f"""
SELECT window_start, window_end, user_id, event, count(*) AS event_count FROM ({INTERACTION_HOURS}) GROUP BY ALL
"""

HOURLY_COUNTS_WITH_PROFILES = (
    f"SELECT * FROM ({HOURLY_COUNTS}) JOIN user_profiles ON user_id = id"
)

HOURLY_COUNTS_BY_DEMOGRAPHIC = f"""
SELECT window_start, gender, age_decade, event, count(*) AS event_count
FROM ({INTERACTION_HOURS})
JOIN (SELECT DISTINCT id, gender, plausible_years // 10 * 10 AS age_decade FROM {_PROFILES_WITH_AGE}) ON user_id = id
GROUP BY ALL
"""

ON_TIME_COUNTS = f"SELECT window_start, user_id, event, count(*) AS event_count FROM {_ON_TIME_INTERACTIONS} GROUP BY ALL"

COUNT_CHANGELOG = f"""
SELECT batch_no, window_start, user_id, event,
       sum(count(*)) OVER (PARTITION BY window_start, user_id, event ORDER BY batch_no)::BIGINT AS event_count
FROM {_ON_TIME_INTERACTIONS} GROUP BY batch_no, window_start, user_id, event
"""

CLOSED_HOUR_COUNTS = f"""
SELECT * FROM ({ON_TIME_COUNTS})
WHERE window_start + INTERVAL 1 HOUR <= (SELECT max(event_time) FROM interactions) - INTERVAL 30 MINUTE
"""

RECONCILED_COUNTS = f"""
SELECT whole.window_start, whole.user_id, whole.event, whole.event_count,
       whole.event_count - coalesce(on_time.event_count, 0) AS late_rows
FROM ({HOURLY_COUNTS}) AS whole LEFT JOIN ({ON_TIME_COUNTS}) AS on_time
  ON whole.window_start = on_time.window_start AND whole.user_id IS NOT DISTINCT FROM on_time.user_id
 AND whole.event IS NOT DISTINCT FROM on_time.event
"""

DROPPED_ROWS_BY_LATENESS = f"""
WITH timed AS (
    SELECT {_HOUR} + INTERVAL 1 HOUR AS hour_end, {_max_time_before_batch("interactions", "event_time")} AS latest
    FROM interactions AS delivered WHERE event_time IS NOT NULL
)
SELECT *, late_rows / nullif(total_rows, 0) AS late_share FROM (
    SELECT lateness_minutes,
           (SELECT count(*) FROM timed WHERE hour_end <= latest - to_minutes(lateness_minutes)) AS late_rows,
           (SELECT count(*) FROM timed) AS total_rows
    FROM unnest([0, 5, 30, 120, 720, 1440]) AS candidates(lateness_minutes)
)
"""

FIRST_HOUR_FLAGS = f"""
SELECT {_INTERACTION_COLUMNS}, post_time AS posted, ({_IN_FIRST_HOUR}) IS TRUE AS in_first_hour
FROM interactions JOIN {_FIRST_POSTS} ON video_id = id
"""

FIRST_HOUR_PAIRS = f"SELECT {_INTERACTION_COLUMNS}, id, name, post_time FROM interactions JOIN video_posts ON {_IN_FIRST_HOUR}"

ON_TIME_FIRST_HOUR_PAIRS = f"""
{_on_time_ctes("5 MINUTE")}
SELECT {_INTERACTION_COLUMNS}, id, name, post_time FROM on_time_reactions JOIN on_time_posts ON {_IN_FIRST_HOUR}
"""

REACTION_TIMELINE = f"""
{_on_time_ctes("2 HOUR")}
SELECT id, post_time, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, event_time) + INTERVAL 15 MINUTE AS window_end, event, count(*) AS event_count
FROM on_time_reactions JOIN (SELECT DISTINCT id, post_time FROM on_time_posts)
  ON video_id = id AND event_time BETWEEN post_time AND post_time + INTERVAL 6 HOUR
GROUP BY ALL
"""

PROFILE_CHANGES = """
WITH earlier AS (SELECT id, name, age, gender FROM user_profiles WHERE id IS NOT NULL),
     later AS (SELECT id, name, age, gender FROM user_profiles_later WHERE id IS NOT NULL)
SELECT *, 'old' AS side, CASE WHEN id IN (SELECT id FROM later) THEN 'changed' ELSE 'removed' END AS change
FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT *, 'new', CASE WHEN id IN (SELECT id FROM earlier) THEN 'changed' ELSE 'added' END
FROM (FROM later EXCEPT FROM earlier)
"""

POSTS_WITHOUT_EARLY_REACTIONS = f"""
WITH {_JOINABLE_CTES}
SELECT id, name, post_time FROM posts ANTI JOIN reactions ON {_IN_FIRST_HOUR}
WHERE post_time + INTERVAL 65 MINUTE < (SELECT max(event_time) FROM reactions)
  AND post_time + INTERVAL 65 MINUTE < (SELECT max(post_time) FROM posts)
"""

FIRST_HOUR_TOTALS = f"""
SELECT id, post_time, {_REACTION_COUNTS},
       (epoch_us(min(event_time)) - epoch_us(post_time)) // 1000000 AS first_delay_seconds
FROM interactions JOIN (SELECT DISTINCT id, post_time FROM video_posts) ON {_IN_FIRST_HOUR} GROUP BY id, post_time
"""

DISTINCT_INTERACTIONS = f"SELECT DISTINCT {_INTERACTION_COLUMNS} FROM interactions WHERE event_time IS NOT NULL"

VIDEO_TOTALS = f"""
SELECT video_id, {_REACTION_COUNTS}, max(event_time) AS last_event_time
FROM interactions WHERE video_id IS NOT NULL GROUP BY video_id
"""

TRENDING_VIDEOS = """
WITH windowed AS (
    SELECT video_id, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM interactions WHERE video_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, video_id)::INTEGER AS video_rank,
       video_id, count(*) AS event_count
FROM windowed GROUP BY window_start, video_id QUALIFY video_rank <= 10
"""

CLOSED_SESSIONS = """
WITH times AS (
    SELECT user_id, event_time, count(*) AS repeats,
           event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE
               AS after_pause
    FROM interactions WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id, event_time
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM times
)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       sum(repeats)::BIGINT AS event_count
FROM numbered GROUP BY user_id, visit HAVING session_end <= (SELECT max(event_time) FROM times) - INTERVAL 30 MINUTE
"""

HEAVY_HITTER_VIDEOS = """
SELECT video_id, count(*) AS estimated_count, (SELECT count(video_id) FROM interactions) AS total_rows
FROM interactions WHERE video_id IS NOT NULL GROUP BY video_id HAVING 1000 * count(*) > total_rows
"""

EARLY_AUDIENCE = f"""
SELECT video_id, gender, count(*) AS user_count, avg(age) AS mean_age
FROM (SELECT DISTINCT video_id, user_id FROM interactions JOIN {_FIRST_POSTS} ON {_IN_FIRST_HOUR})
JOIN (SELECT id, gender, max(plausible_years) AS age FROM {_PROFILES_WITH_AGE} GROUP BY ALL) ON user_id = id
GROUP BY ALL
"""

JOIN_LOSSES = f"""
WITH {_JOINABLE_CTES}, classified AS (
    SELECT event_time::DATE AS event_day,
           CASE WHEN user_id IS NULL THEN 'no_user'
                WHEN EXISTS (FROM user_profiles WHERE id = user_id) THEN 'matched'
                ELSE 'no_profile' END AS profile_status,
           CASE WHEN video_id IS NULL OR event_time IS NULL THEN 'incomplete'
                WHEN NOT EXISTS (FROM posts WHERE id = video_id) THEN 'no_post'
                WHEN EXISTS (FROM posts WHERE {_IN_FIRST_HOUR}) THEN 'matched'
                WHEN NOT EXISTS (FROM posts WHERE id = video_id AND post_time <= event_time) THEN 'before_post'
                ELSE 'after_first_hour' END AS post_status
    FROM interactions
)
SELECT *, count(*) AS row_count FROM classified GROUP BY ALL
"""

_REACTIONS_WITH_DEMOGRAPHICS = f"""
SELECT * FROM (
    SELECT unnest(['gender', 'age']) AS test, unnest([gender, years::VARCHAR]) AS a, event AS b
    FROM interactions JOIN {_PROFILES_WITH_AGE} ON user_id = id WHERE event IN ('Like', 'Comment', 'Forward')
) WHERE a IS NOT NULL
"""

REACTION_CHI_SQUARE = f"SELECT * RENAME (test AS attribute) FROM ({chi_square_tests(_REACTIONS_WITH_DEMOGRAPHICS)})"
