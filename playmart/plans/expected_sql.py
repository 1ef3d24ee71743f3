"""Reference DuckDB SQL for the warehouse jobs, run over a data folder's tables. Tests compare job output to it."""

from playmart.sources.expected_sql import EVENT_FEED_CTES, SONG_FEED_CTES

_LATEST_FIRST = "ts DESC NULLS LAST, level NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST"


def build_star_ctes(events: str, songs: str, prefix: str = "") -> str:
    """Build the CTEs that derive plays, facts and dimensions from the two staging relations."""
    return f"""
{prefix}plays AS (
    SELECT *, make_timestamp(ts // 1000 * 1000000) AS start_time FROM {events} WHERE page = 'NextSong'
),
{prefix}facts AS (
    SELECT DISTINCT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
    FROM {prefix}plays LEFT JOIN {songs} ON artist = artist_name AND song = title
),
{prefix}users AS (
    SELECT DISTINCT user_id, first_name, last_name, gender, level FROM {prefix}plays
    WHERE user_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
),
{prefix}current_users AS (
    SELECT user_id, first_name, last_name, gender, level, ts AS last_ts FROM {prefix}plays
    WHERE user_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {_LATEST_FIRST}) = 1
),
{prefix}songs AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration FROM {songs}
    WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
),
{prefix}artists AS (
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM {songs} WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
),
{prefix}times AS (
    SELECT DISTINCT start_time, hour(start_time)::int AS hour, day(start_time)::int AS day,
           week(start_time)::int AS week, month(start_time)::int AS month, year(start_time)::int AS year,
           dayofweek(start_time)::int AS weekday
    FROM {prefix}facts WHERE start_time IS NOT NULL
)"""


STAR = build_star_ctes("events_stage", "songs_stage")

STAR_COUNTS = """
SELECT 'songplays' AS table_name, count(*) AS row_count, count(*) AS key_count FROM facts
UNION ALL SELECT 'users', count(*), count(DISTINCT user_id) FROM users
UNION ALL SELECT 'songs', count(*), count(DISTINCT song_id) FROM songs
UNION ALL SELECT 'artists', count(*), count(DISTINCT artist_id) FROM artists
UNION ALL SELECT 'time', count(*), count(DISTINCT start_time) FROM times"""

BUILD_STAR_SCHEMA = f"WITH {STAR} {STAR_COUNTS}"

# Surrogate key assignment is nondeterministic, so the fact queries omit the id.
FACTS_WITHOUT_IDS = f"WITH {STAR} SELECT * FROM facts"

DIM_USERS = f"WITH {STAR} SELECT * FROM users"

DIM_USERS_CURRENT = f"WITH {STAR} SELECT * EXCLUDE (last_ts) FROM current_users"

DIM_SONGS = f"WITH {STAR} SELECT * FROM songs"

DIM_ARTISTS = f"WITH {STAR} SELECT * FROM artists"

DIM_TIME = f"WITH {STAR} SELECT * FROM times"

SONGS_SORTED_TITLE_LOOKUP = (
    f"WITH {STAR} SELECT * FROM songs WHERE title >= 'M' AND title < 'P'"
)

STAGE_LOGS_ALL_OR_NOTHING = f"""
WITH {EVENT_FEED_CTES}
SELECT file_path, if(count(reason) > 0, 'failed', 'loaded') AS status,
       if(count(reason) > 0, 0, count(*) FILTER (is_good)) AS rows_loaded,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line
FROM events_checked GROUP BY file_path"""

EXPORT_WIDE_PLAYS = f"""
WITH {STAR}
SELECT f.*,
       (SELECT min(title) FROM songs WHERE song_id = f.song_id) AS title,
       (SELECT min(name) FROM artists WHERE artist_id = f.artist_id) AS artist_name,
       (SELECT gender FROM current_users WHERE user_id = f.user_id) AS gender,
       year(start_time)::int AS year, month(start_time)::int AS month
FROM facts f"""

_WITH_DELIVERED_EVENTS = f"""{STAR}, {EVENT_FEED_CTES},
all_events AS (FROM events_stage UNION ALL BY NAME FROM events_delivered),
{build_star_ctes("all_events", "songs_stage", "later_")}"""

APPENDED_FACTS_WITHOUT_IDS = f"""
WITH {_WITH_DELIVERED_EVENTS}
SELECT *, false AS is_new FROM facts
UNION ALL SELECT *, true FROM (FROM later_facts EXCEPT FROM facts)"""

UPSERT_CURRENT_USERS = f"""
WITH {_WITH_DELIVERED_EVENTS}
SELECT merged.*,
       CASE WHEN stored.user_id IS NULL THEN 'inserted'
            WHEN [merged.first_name, merged.last_name, merged.gender, merged.level] IS DISTINCT FROM
                 [stored.first_name, stored.last_name, stored.gender, stored.level] THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM later_current_users merged LEFT JOIN current_users stored ON merged.user_id = stored.user_id"""

REFRESH_DAILY_TOTALS = f"""
WITH {_WITH_DELIVERED_EVENTS},
touched AS (
    SELECT make_timestamp(ts // 1000 * 1000000)::date FROM events_delivered
    WHERE page = 'NextSong' AND ts IS NOT NULL
),
totals AS (
    SELECT start_time::date AS play_date, count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM later_facts WHERE start_time IS NOT NULL GROUP BY play_date
)
SELECT *, play_date IN (FROM touched) AS refreshed FROM totals"""

UPSERT_SONGS = f"""
WITH {STAR}, {SONG_FEED_CTES},
winners AS (
    SELECT song_id, title, artist_id, year, duration FROM songs_checked
    WHERE is_good AND song_id IS NOT NULL AND artist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path DESC) = 1
)
SELECT *, if(song_id IN (SELECT song_id FROM songs), 'replaced', 'inserted') AS outcome FROM winners
UNION ALL SELECT *, 'kept' FROM songs WHERE song_id NOT IN (SELECT song_id FROM winners)"""

BACKFILL_SONG_IDS = f"""
WITH {STAR}, {SONG_FEED_CTES},
all_songs AS (FROM songs_stage UNION ALL BY NAME FROM songs_delivered),
{build_star_ctes("events_stage", "all_songs", "later_")}
SELECT *, 'removed' AS outcome FROM (FROM facts EXCEPT FROM later_facts)
UNION ALL SELECT *, 'added' FROM (FROM later_facts EXCEPT FROM facts)"""

UPDATE_STAR_SCHEMA = f"""
WITH {EVENT_FEED_CTES}, {SONG_FEED_CTES},
all_events AS (FROM events_stage UNION ALL BY NAME FROM events_delivered),
all_songs AS (FROM songs_stage UNION ALL BY NAME FROM songs_delivered),
{build_star_ctes("all_events", "all_songs")}
{STAR_COUNTS}"""

_REMAINING_EVENTS = """(
    SELECT * FROM events_stage
    WHERE user_id IS NULL OR user_id IN (SELECT user_id FROM events_stage WHERE ts >= epoch_ms(DATE '2024-12-09'))
)"""


def _table_counts_sql(events: str) -> str:
    return f"""(
    WITH {build_star_ctes(events, "songs_stage")} {STAR_COUNTS}
    UNION ALL SELECT 'events_stage', count(*), NULL FROM {events}
    UNION ALL SELECT 'songs_stage', count(*), NULL FROM songs_stage
)"""


ERASE_USERS = f"""
SELECT table_name, whole.row_count - rest.row_count AS rows_erased, rest.row_count, rest.key_count
FROM {_table_counts_sql("events_stage")} whole JOIN {_table_counts_sql(_REMAINING_EVENTS)} rest USING (table_name)"""
