"""What the analytics return, in plain DuckDB SQL over a data folder's tables. Tests compare the two.

The statements say each result in the most direct way, and are only meant for small data.
"""

from playmart.plans.expected_sql import STAR


def _build_top_ten_sql(column: str, count_name: str) -> str:
    return f"""
SELECT {column}, count(*) AS {count_name} FROM facts WHERE {column} IS NOT NULL
GROUP BY {column} ORDER BY {count_name} DESC, {column} LIMIT 10"""


def _build_report_rows_sql(question: str, column: str) -> str:
    return f"""
SELECT '{question}' AS question, {column}::varchar AS item,
       row_number() OVER (ORDER BY n DESC, {column})::int AS rank, n::double AS value
FROM ({_build_top_ten_sql(column, "n")})"""


_PLAYS_PER_SESSION = "count(*) / nullif(count(DISTINCT [session_id]), 0)"

TOP_SONGS = f"WITH {STAR} {_build_top_ten_sql('song_id', 'num_plays')}"

TOP_LOCATIONS = f"WITH {STAR} {_build_top_ten_sql('location', 'number_of_plays')}"

TOP_USER_AGENTS = f"WITH {STAR} {_build_top_ten_sql('user_agent', 'num_users')}"

TOP_USERS = f"WITH {STAR} {_build_top_ten_sql('user_id', 'num_songs_played')}"

AVG_PLAYS_PER_SESSION = (
    f"WITH {STAR} SELECT {_PLAYS_PER_SESSION} AS average_listens_per_session FROM facts"
)

PLAYS_BY_LEVEL = f"WITH {STAR} SELECT level, count(*) AS songplays_per_tier FROM facts GROUP BY level"

ANALYTICS_REPORT = f"""
WITH {STAR}
{_build_report_rows_sql("top_songs", "song_id")}
UNION ALL {_build_report_rows_sql("top_locations", "location")}
UNION ALL {_build_report_rows_sql("top_user_agents", "user_agent")}
UNION ALL {_build_report_rows_sql("top_users", "user_id")}
UNION ALL SELECT 'plays_by_level', level, NULL, count(*) FROM facts GROUP BY level
UNION ALL SELECT 'avg_plays_per_session', NULL, NULL, {_PLAYS_PER_SESSION} FROM facts"""

ADHOC_STAR_SQL = f"""
WITH {STAR}, songplays AS (SELECT row_number() OVER () AS songplay_id, * FROM facts)
SELECT name AS artist_name, title, count(DISTINCT songplay_id) AS weekend_plays,
       count(DISTINCT user_id) AS listeners
FROM songplays f
JOIN songs ON f.song_id = songs.song_id
JOIN artists ON f.artist_id = artists.artist_id
JOIN times ON f.start_time = times.start_time
WHERE weekday IN (0, 6) GROUP BY name, title"""

TOP_ARTISTS = f"""
WITH {STAR}
SELECT artist_id, (SELECT min(artist_name) FROM songs_stage WHERE artist_id = f.artist_id) AS name,
       count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs
FROM facts f WHERE artist_id IS NOT NULL GROUP BY artist_id ORDER BY plays DESC, artist_id LIMIT 10"""

WEEKLY_SONG_CHART = f"""
WITH {STAR},
counts AS (
    SELECT date_trunc('week', start_time)::date AS week_start, song_id, count(*) AS plays
    FROM facts WHERE start_time IS NOT NULL AND song_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id)::int AS rank FROM counts
)
SELECT this.week_start, this.rank, this.song_id, this.plays, earlier.rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier ON earlier.song_id = this.song_id AND earlier.week_start = this.week_start - 7
WHERE this.rank <= 10"""

TOP_SONGS_PER_LOCATION = f"""
WITH {STAR},
counts AS (
    SELECT location, song_id, count(*) AS plays
    FROM facts WHERE location IS NOT NULL AND song_id IS NOT NULL GROUP BY ALL
)
SELECT location, row_number() OVER (PARTITION BY location ORDER BY plays DESC, song_id)::int AS rank,
       song_id, plays,
       (plays / sum(plays) OVER (PARTITION BY location))
           / (sum(plays) OVER (PARTITION BY song_id) / sum(plays) OVER ()) AS lift
FROM counts QUALIFY rank <= 10"""

CATALOG_REACH_BY_DECADE = f"""
WITH {STAR},
listed AS (SELECT song_id, max(year) FILTER (year > 0) // 10 * 10 AS decade FROM songs GROUP BY song_id)
SELECT decade, count(DISTINCT listed.song_id) AS songs, count(DISTINCT facts.song_id) AS songs_played,
       count(facts.song_id) AS plays
FROM listed LEFT JOIN facts ON listed.song_id = facts.song_id GROUP BY decade"""

PLAYS_BY_WEEKDAY_HOUR = f"""
WITH {STAR}
SELECT dayofweek(start_time)::int AS weekday, hour(start_time)::int AS hour, level, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, count(*) / sum(count(*)) OVER (PARTITION BY level) AS share
FROM facts WHERE start_time IS NOT NULL GROUP BY 1, 2, 3"""

PLAYS_CALENDAR_ROLLUP = f"""
WITH {STAR}
SELECT ['day', 'month', 'year', 'all'][1 + grouping(year) + grouping(month) + grouping(day)] AS grain,
       year, month, day, grouping(level) = 1 AS all_levels, level,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM facts JOIN times USING (start_time)
GROUP BY ROLLUP (year, month, day), ROLLUP (level) HAVING count(*) > 0"""

PEAK_CONCURRENT_PLAYS = f"""
WITH {STAR},
spans AS (
    SELECT DISTINCT user_id, session_id, ts // 1000 AS start, length
    FROM plays WHERE ts IS NOT NULL AND length > 0 AND length <= 86400
),
running AS (
    SELECT make_timestamp(tick * 1000000) AS moment, count(*) AS n
    FROM (SELECT unnest(range(start, start + ceil(length)::bigint)) AS tick FROM spans) GROUP BY tick
)
SELECT date_trunc('hour', moment) AS hour_start, max(n) AS peak_plays,
       first(moment ORDER BY n DESC, moment) AS peak_time, sum(n)::bigint AS play_seconds
FROM running GROUP BY hour_start"""

PLAYS_BY_USER_DIMENSION = f"""
WITH {STAR}
SELECT gender, u.level AS current_level, f.level AS play_level, count(*) AS plays,
       count(DISTINCT f.user_id) AS listeners
FROM facts f LEFT JOIN current_users u ON f.user_id = u.user_id GROUP BY ALL"""

LISTENERS_PER_USER_AGENT = f"""
WITH {STAR},
uses AS (
    SELECT user_agent, user_id, count(*) AS n,
           row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, user_agent) AS preference
    FROM facts WHERE user_agent IS NOT NULL GROUP BY user_agent, user_id
)
SELECT user_agent, sum(n)::bigint AS plays, count(user_id) AS listeners,
       count(user_id) FILTER (preference = 1) AS main_listeners
FROM uses GROUP BY user_agent"""

_ACTIVE_DAYS = """
active AS (
    SELECT DISTINCT user_id, epoch_ms(ts)::date AS day, min(epoch_ms(ts)::date) OVER (PARTITION BY user_id) AS debut
    FROM plays WHERE user_id IS NOT NULL AND ts IS NOT NULL
)"""

ROLLING_ACTIVE_LISTENERS = f"""
WITH {STAR}, {_ACTIVE_DAYS}
SELECT play_date, count(DISTINCT user_id) FILTER (day = play_date) AS active_1d,
       count(DISTINCT user_id) FILTER (day > play_date - 7) AS active_7d, count(DISTINCT user_id) AS active_28d,
       count(DISTINCT user_id) FILTER (debut = play_date) AS new_listeners
FROM (SELECT DISTINCT day AS play_date FROM active) JOIN active ON day BETWEEN play_date - 27 AND play_date
GROUP BY play_date"""

COHORT_RETENTION = f"""
WITH {STAR}, {_ACTIVE_DAYS},
members AS (
    SELECT user_id, date_trunc('week', debut)::date AS cohort_week, ((day - cohort_week) // 7)::int AS weeks_since
    FROM active
),
sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM members GROUP BY cohort_week)
SELECT cohort_week, weeks_since, cohort_size, count(DISTINCT user_id) AS retained,
       count(DISTINCT user_id) / cohort_size AS retention
FROM members JOIN sizes USING (cohort_week) GROUP BY cohort_week, weeks_since, cohort_size"""

LISTENER_PROFILES = f"""
WITH {STAR},
dates AS (
    SELECT DISTINCT user_id, start_time::date AS day,
           day - dense_rank() OVER (PARTITION BY user_id ORDER BY start_time::date)::int AS streak
    FROM facts WHERE start_time IS NOT NULL
),
streaks AS (SELECT user_id, count(*) AS n FROM dates GROUP BY user_id, streak),
heard AS (SELECT user_id, artist_id, count(*) AS n FROM facts WHERE artist_id IS NOT NULL GROUP BY ALL)
SELECT user_id, count(*) AS plays, count(DISTINCT start_time::date)::int AS active_days,
       coalesce((SELECT max(n) FROM streaks WHERE user_id = f.user_id), 0)::int AS longest_streak,
       (SELECT first(artist_id ORDER BY n DESC, artist_id) FROM heard WHERE user_id = f.user_id) AS top_artist_id,
       count(*) FILTER (level = 'paid') / count(*) AS paid_share
FROM facts f WHERE user_id IS NOT NULL GROUP BY user_id"""

USER_LEVEL_HISTORY = f"""
WITH {STAR},
moments AS (
    SELECT user_id, ts, min(level) AS level FROM plays
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY user_id, ts
),
changes AS (FROM moments QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts))
SELECT user_id, (row_number() OVER history)::int AS version, level, ts AS valid_from,
       lead(ts) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY user_id ORDER BY ts)"""


def _build_funnel_step_sql(number: int, condition: str) -> str:
    return f"""
step{number} AS (
    SELECT user_id, min(ts) AS reached, min(ts) - min(earlier.reached) AS waited
    FROM events_stage JOIN step{number - 1} earlier USING (user_id)
    WHERE {condition} AND ts > earlier.reached GROUP BY user_id
)"""


UPGRADE_FUNNEL = f"""
WITH step1 AS (
    SELECT user_id, min(ts) AS reached FROM events_stage
    WHERE page = 'NextSong' AND level = 'free' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id
),
{_build_funnel_step_sql(2, "page = 'Upgrade'")},
{_build_funnel_step_sql(3, "page = 'ConfirmUpgrade'")},
{_build_funnel_step_sql(4, "page = 'NextSong' AND level = 'paid'")},
totals AS (
    SELECT 1 AS step, count(*) AS users, NULL::double AS mean_seconds FROM step1
    UNION ALL SELECT 2, count(*), avg(waited) / 1000 FROM step2
    UNION ALL SELECT 3, count(*), avg(waited) / 1000 FROM step3
    UNION ALL SELECT 4, count(*), avg(waited) / 1000 FROM step4
)
SELECT step, users, users / nullif(lag(users) OVER (ORDER BY step), 0) AS conversion, mean_seconds FROM totals"""

SESSION_SUMMARIES = f"""
WITH {STAR},
sessions AS (
    SELECT user_id, session_id, min(start_time) AS first_play, max(start_time) AS last_play, count(*) AS plays,
           count(*) FILTER (level = 'paid') AS paid_plays, count(DISTINCT song_id) AS songs
    FROM facts WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL
)
SELECT *, date_diff('second', lag(last_play) OVER visits, first_play) AS seconds_away
FROM sessions WINDOW visits AS (PARTITION BY user_id ORDER BY first_play, session_id)"""

PAGE_TRANSITIONS = """
WITH visits AS (
    SELECT DISTINCT user_id, session_id, ts, item_in_session, page FROM events_stage
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
),
steps AS (
    SELECT page, lead(page) OVER (
        PARTITION BY user_id, session_id ORDER BY ts, item_in_session NULLS FIRST, page
    ) AS next_page FROM visits
)
SELECT page, next_page, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM steps GROUP BY page, next_page"""

SONG_SKIP_RATES = f"""
WITH {STAR},
once AS (
    SELECT DISTINCT user_id, session_id, ts // 1000 AS start, artist, song, length FROM plays
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
),
heard AS (
    SELECT *, lead(start) OVER (
        PARTITION BY user_id, session_id ORDER BY start, artist NULLS FIRST, song NULLS FIRST, length NULLS FIRST
    ) - start AS seconds FROM once
)
SELECT artist, song, count(*) AS judged, count(*) FILTER (seconds < length / 2) AS skipped,
       skipped / judged AS skip_rate
FROM heard
WHERE seconds IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL AND isfinite(length) AND length > 0
GROUP BY artist, song"""

SONG_MOVES = f"""
WITH {STAR},
steps AS (
    SELECT min(song_id) AS song_id,
           lead(min(facts.song_id)) OVER (PARTITION BY user_id, session_id ORDER BY start_time) AS next_song_id
    FROM facts
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND start_time IS NOT NULL AND song_id IS NOT NULL
    GROUP BY user_id, session_id, start_time
)
SELECT song_id, next_song_id, count(*) AS moves FROM steps WHERE song_id <> next_song_id GROUP BY ALL"""

NEXT_SONG_TRANSITIONS = f"""
SELECT song_id, row_number() OVER (PARTITION BY song_id ORDER BY moves DESC, next_song_id)::int AS rank,
       next_song_id, moves, moves / sum(moves) OVER (PARTITION BY song_id) AS share
FROM ({SONG_MOVES}) QUALIFY rank <= 10"""

SIMILAR_SONGS_BY_SESSION = f"""
WITH {STAR},
members AS (
    SELECT user_id, session_id, song_id, count(*) OVER (PARTITION BY song_id) AS n FROM facts
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND song_id IS NOT NULL
    GROUP BY user_id, session_id, song_id
),
pairs AS (
    SELECT a.song_id, b.song_id AS other_song_id, count(*) AS shared,
           count(*) / (a.n + b.n - count(*)) AS similarity
    FROM members a JOIN members b USING (user_id, session_id)
    WHERE a.song_id <> b.song_id GROUP BY a.song_id, b.song_id, a.n, b.n HAVING count(*) >= 2
)
SELECT song_id, row_number() OVER (PARTITION BY song_id ORDER BY similarity DESC, other_song_id)::int AS rank,
       other_song_id, shared, similarity
FROM pairs QUALIFY rank <= 10"""

FREQUENT_ARTIST_SETS = f"""
WITH RECURSIVE {STAR},
members AS (
    SELECT DISTINCT [user_id, session_id] AS visit, artist_id FROM facts
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND artist_id IS NOT NULL
),
total AS (SELECT count(DISTINCT visit) AS n FROM members),
grown AS (
    SELECT visit, [artist_id] AS ids FROM members
    UNION ALL
    SELECT visit, list_append(ids, artist_id) FROM grown JOIN members USING (visit)
    WHERE len(ids) < 4 AND artist_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, artist_id) >= (SELECT greatest(5, n / 1000) FROM total)
)
SELECT array_to_string(ids, ',') AS artist_ids, len(ids)::int AS set_size, count(*) AS sessions,
       count(*) / (SELECT n FROM total) AS support
FROM grown WHERE len(ids) > 1 GROUP BY ids"""

ACCOUNT_SHARING = """
WITH presence AS (
    SELECT DISTINCT user_id, location, unnest(range(ts // 1000, ts // 1000 + ceil(length)::bigint)) AS second
    FROM events_stage
    WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL AND location <> ''
      AND length > 0 AND length <= 86400
)
SELECT user_id, any_value(locations) AS locations, count(*) AS listening_seconds,
       count(*) FILTER (places > 1) AS shared_seconds, max(places) AS peak_locations
FROM (SELECT user_id, second, count(*) AS places FROM presence GROUP BY ALL)
JOIN (SELECT user_id, count(DISTINCT location) AS locations FROM presence GROUP BY ALL) USING (user_id)
GROUP BY user_id"""
