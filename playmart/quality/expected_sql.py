"""What the audits and matching aids return, in plain DuckDB SQL over a data folder's tables.

Tests compare the two. The statements are only meant for small data.
"""

from playmart.plans.expected_sql import STAR
from playmart.sources.expected_sql import EVENT_FEED_CTES, SONG_FEED_CTES
from playmart.warehouse.tables import ARTISTS, SONGS, STAGING_TABLES, USERS, Table

_UNION = "\nUNION ALL "
_DIMENSIONS = (
    ("users", "users", "user_id"),
    ("songs", "songs", "song_id"),
    ("artists", "artists", "artist_id"),
    ("time", "times", "start_time"),
)

REJECTED_FEED_RECORDS = f"WITH {EVENT_FEED_CTES}, {SONG_FEED_CTES}" + _UNION.join(
    f"""
SELECT '{feed}' AS feed, file_path, line_no, reason, column_name FROM {feed}_checked WHERE reason IS NOT NULL"""
    for feed in ("events", "songs")
)

FEED_KEY_DRIFT = f"""
WITH {EVENT_FEED_CTES}, {SONG_FEED_CTES},
entries AS (
    SELECT 'events' AS feed, key, type, '$[''' || key || ''']' IN (SELECT json_path FROM event_json_paths) AS mapped
    FROM events_records, json_each(object)
    UNION ALL
    SELECT 'songs', key, type, key IN (SELECT name FROM songs_columns) FROM songs_records, json_each(object)
)
SELECT feed, key AS json_key,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS records, mapped
FROM entries GROUP BY ALL"""


def _rule_counts_sql(table: Table) -> str:
    broken = {(name, "required"): f"{name} IS NULL" for name in table.required}
    broken |= {
        (name, "max_length"): f"coalesce(strlen({name}), 0) > 256"
        for name in table.text_columns
    }
    return _UNION.join(f"""
SELECT '{table.name}' AS table_name, '{name}' AS column_name, '{rule}' AS rule,
       count(*) FILTER ({condition}) AS violations,
       count(*) FILTER (NOT ({" OR ".join(broken.values())})) AS rows_written
FROM {table.name}""" for (name, rule), condition in broken.items())


ENFORCE_COLUMN_RULES = """
WITH users AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM events_stage WHERE page = 'NextSong'),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM songs_stage),
artists AS (
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude, artist_longitude
    FROM songs_stage
)""" + _UNION.join(map(_rule_counts_sql, (USERS, SONGS, ARTISTS)))

AUDIT_DUPLICATE_KEYS = f"WITH {STAR}" + _UNION.join(f"""
SELECT '{name}' AS table_name, {key}::varchar AS key_value, count(*) AS row_count
FROM {rows} GROUP BY {key} HAVING count(*) > 1""" for name, rows, key in _DIMENSIONS)

AUDIT_ORPHAN_KEYS = f"WITH {STAR}" + _UNION.join(
    f"""
SELECT '{name}' AS dimension, count(*) AS facts, count(*) FILTER (id IS NULL) AS null_keys,
       count(id) FILTER (n = 0) AS orphans, count(*) FILTER (n > 1) AS ambiguous,
       coalesce(sum(n), 0)::bigint AS joined_rows
FROM (SELECT {key} AS id, (SELECT count(*) FROM {rows} WHERE {key} = f.{key}) AS n FROM facts f)"""
    for name, rows, key in _DIMENSIONS
)

RECONCILE_PLAYS_TO_FACTS = f"""
WITH {STAR},
looked_up AS (
    SELECT start_time::date AS play_date,
           (SELECT count(*) FROM songs_stage WHERE artist_name = artist AND title = song) AS n
    FROM plays
),
logged AS (
    SELECT play_date, count(*) AS play_events, count(*) FILTER (n = 0) AS unmatched_events,
           sum(greatest(n - 1, 0))::bigint AS added_by_lookup
    FROM looked_up GROUP BY play_date
),
kept AS (SELECT start_time::date AS fact_date, count(*) AS fact_rows FROM facts GROUP BY fact_date)
SELECT logged.*, play_events + added_by_lookup - fact_rows AS removed_as_repeats, fact_rows
FROM logged JOIN kept ON play_date IS NOT DISTINCT FROM fact_date"""


def _column_profile_sql(table: Table, name: str) -> str:
    text_measures = "NULL::bigint AS empty_count, NULL::int AS max_bytes"
    if name in table.text_columns:
        text_measures = f"count(*) FILTER ({name} = '') AS empty_count, max(strlen({name}))::int AS max_bytes"
    return f"""
SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
       count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
       (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM {table.name} GROUP BY {name})) AS top_count,
       {text_measures}
FROM {table.name}"""


PROFILE_STAGING_COLUMNS = _UNION.join(
    _column_profile_sql(table, name)
    for table in STAGING_TABLES
    for name in table.columns
)

AMBIGUOUS_SONG_LOOKUPS = f"""
WITH {STAR}
SELECT artist_name, title, count(DISTINCT [song_id, artist_id]) AS candidates,
       (SELECT count(*) FROM plays WHERE artist = artist_name AND song = title) AS play_events
FROM songs_stage WHERE artist_name IS NOT NULL AND title IS NOT NULL
GROUP BY artist_name, title HAVING candidates > 1"""

MATCH_SONGS_BY_DURATION = f"""
WITH {STAR},
tracks AS (
    SELECT artist, song, length, count(*) AS play_events FROM plays
    WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL
)
SELECT artist, song, length, song_id, artist_id, play_events
FROM tracks LEFT JOIN songs_stage
    ON artist = artist_name AND song = title AND song_id IS NOT NULL AND artist_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY artist, song, length
    ORDER BY if(isfinite(duration - length), abs(duration - length), NULL) NULLS LAST, song_id, artist_id
) = 1"""

_MISSED = """
missed AS (
    FROM plays ANTI JOIN songs_stage ON artist = artist_name AND song = title
    WHERE artist IS NOT NULL AND song IS NOT NULL
)"""

UNMATCHED_SONGS = f"""
WITH {STAR}, {_MISSED}
SELECT artist, song, count(*) AS play_events, count(DISTINCT user_id) AS listeners, max(ts) AS last_ts,
       EXISTS (FROM songs_stage WHERE artist_name = artist) AS artist_known
FROM missed GROUP BY artist, song"""


def _normalize_text_sql(column: str) -> str:
    return f"trim(regexp_replace(lower(nfc_normalize({column})), ' +', ' ', 'g'), ' ')"


# DuckDB measures edits in bytes, so each pair's characters are first renamed to one-byte ones.
SUGGEST_SONG_MATCHES = f"""
WITH {STAR}, {_MISSED},
pairs AS (
    SELECT DISTINCT artist, song, song_id,
           regexp_extract_all({_normalize_text_sql("song")}, '(?s).') AS played,
           regexp_extract_all({_normalize_text_sql("title")}, '(?s).') AS listed
    FROM missed JOIN songs_stage ON {_normalize_text_sql("artist")} = {_normalize_text_sql("artist_name")}
    WHERE song_id IS NOT NULL AND title IS NOT NULL
),
measured AS (
    SELECT artist, song, song_id, levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN played], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN listed], '')
    )::int AS distance
    FROM (SELECT *, list_distinct(played || listed) AS alphabet FROM pairs WHERE abs(len(played) - len(listed)) <= 2)
)
FROM measured WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY distance, song_id) = 1"""

MERGE_ARTIST_ROWS = """
WITH votes AS (SELECT DISTINCT * FROM songs_stage WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL),
named AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_name AS name FROM votes
    GROUP BY artist_id, name ORDER BY artist_id, count(*) DESC, name
),
located AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_location AS location FROM votes WHERE location <> ''
    GROUP BY artist_id, location ORDER BY artist_id, count(*) DESC, location
),
mapped AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_latitude AS latitude, artist_longitude AS longitude
    FROM votes WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY artist_id, latitude, longitude ORDER BY artist_id, count(*) DESC, latitude, longitude
)
FROM named LEFT JOIN located USING (artist_id) LEFT JOIN mapped USING (artist_id)"""

ARTIST_IDENTITY_GROUPS = """
WITH RECURSIVE
credits AS (SELECT DISTINCT artist_id, artist_name FROM songs_stage WHERE artist_id IS NOT NULL AND artist_name <> ''),
reach AS (
    SELECT artist_id, artist_id AS other FROM credits
    UNION
    SELECT reach.artist_id, b.artist_id
    FROM reach JOIN credits a ON a.artist_id = reach.other JOIN credits b ON a.artist_name = b.artist_name
)
SELECT reach.artist_id, min(other) AS group_id, count(DISTINCT other) AS group_ids,
       count(DISTINCT artist_name) AS group_names
FROM reach JOIN credits ON credits.artist_id = reach.other GROUP BY reach.artist_id"""

AUDIT_LOST_EVENTS = """
WITH positions AS (
    SELECT user_id, session_id, item_in_session::bigint AS position, max(ts) AS before_ts,
           lead(position) OVER onward AS following, lead(min(ts)) OVER onward AS after_ts
    FROM events_stage WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    GROUP BY user_id, session_id, position
    WINDOW onward AS (PARTITION BY user_id, session_id ORDER BY position)
)
SELECT user_id, session_id, (position + 1)::int AS first_missing, (following - 1)::int AS last_missing,
       following - position - 1 AS missing_events, before_ts, after_ts
FROM positions WHERE following > position + 1"""
