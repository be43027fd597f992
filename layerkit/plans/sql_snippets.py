"""DuckDB SQL fragments shared by the cross-check statements of the queries.

Each query module keeps, next to its Spark code, a DuckDB statement stating
the same result over the feed tables registered as views by name.  These
fragments restate the layer definitions once: the current file of each run
date, the raw, main and views layers, and the counter and date rules.
"""

from __future__ import annotations

from layerkit.plans import songs

# Pinned clock of the batch jobs, as SQL literals.
AUDIT_AT = "TIMESTAMP '2024-06-01 12:00:00'"
AS_OF = "DATE '2024-06-01'"

_WS = r"[ \t\r\n]"


def counter(x: str) -> str:
    """The counter rule: blank is 0, else commas and edge whitespace removed, sign and digits."""
    digits = f"regexp_replace(regexp_replace({x}, ',', '', 'g'), '^{_WS}+|{_WS}+$', '', 'g')"
    return (
        f"(CASE WHEN {x} IS NULL OR regexp_full_match({x}, '{_WS}*') THEN 0::BIGINT "
        f"WHEN regexp_full_match({digits}, '[+-]?[0-9]+') THEN TRY_CAST({digits} AS BIGINT) END)"
    )


def counter_ok(x: str) -> str:
    """True when the counter rule accepts the value (blank included)."""
    digits = f"regexp_replace(regexp_replace({x}, ',', '', 'g'), '^{_WS}+|{_WS}+$', '', 'g')"
    return (
        f"({x} IS NULL OR regexp_full_match({x}, '{_WS}*') OR "
        f"(regexp_full_match({digits}, '[+-]?[0-9]+') AND TRY_CAST({digits} AS BIGINT) IS NOT NULL))"
    )


def mdy_date(x: str) -> str:
    """A strict month/day/year text as a DATE, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND NOT suffix({x}, '/0000') "
        f"THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END)"
    )


def line_total(prefix: str = "") -> str:
    """A feed line's plays: the four counted platforms parsed and summed."""
    return " + ".join(counter(prefix + f) for f, _, _, _ in songs.COUNTED_PLATFORMS)


CURRENT_DELIVERIES = """cur_del AS (
  SELECT run_date, delivery_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY received_at DESC, delivery_id DESC) AS rn
    FROM feed_deliveries) WHERE rn = 1)"""

CURRENT_LINES = CURRENT_DELIVERIES + """,
cur_lines AS (SELECT f.* REPLACE (d.run_date AS run_date, d.received_at AS received_at)
              FROM song_feed f JOIN cur_del d ON f.delivery_id = d.delivery_id)"""

# Each delivery's run date as most of its lines carry it (ties: the earliest), and its arrival.
DELIVERY_STAMPS = """stamps AS (
  SELECT delivery_id, run_date, received_at FROM (
    SELECT delivery_id, run_date, max(max(received_at)) OVER (PARTITION BY delivery_id) AS received_at,
           row_number() OVER (PARTITION BY delivery_id ORDER BY count(*) DESC, run_date) AS rn
    FROM song_feed GROUP BY delivery_id, run_date) WHERE rn = 1)"""


def raw_select(source: str, closing: str = "run_date", audit: str = AUDIT_AT) -> str:
    """SELECT of the 31 raw columns from feed lines in ``source``."""
    cols = []
    for _, f, r in songs.STAGING_LAYOUT:
        value = f"nullif({f}, '')"
        if f == "release_date":
            value = f"strftime({mdy_date(value)}, '%Y-%m-%d')"
        cols.append(f"{value} AS {r}")
    cols.append(f"{closing} AS closing_date")
    cols.append(f"{audit} AS audit_date")
    return f"SELECT {', '.join(cols)} FROM {source}"


RAW = CURRENT_LINES + f""",
raw AS ({raw_select('cur_lines')})"""

MAIN = RAW + f""",
main AS (
  SELECT cr_isrc_id AS cm_song_id, cr_track_name AS cm_track_name, cr_album_name AS cm_album_name,
         cr_artist_name AS cm_artist_name, CAST(cr_release_date AS DATE) AS cm_release_date,
         cr_gloval_rank AS cm_gloval_rank, cr_track_score AS cm_track_score,
         cr_explicit_content AS cm_explicit_content,
         CAST(date_diff('day', CAST(cr_release_date AS DATE), {AS_OF}) AS BIGINT) * 86400 AS cm_song_antiquity_unix,
         closing_date, {AUDIT_AT} AS audit_date
  FROM raw)"""

VIEWS = RAW + f""",
views_parsed AS (
  SELECT cr_isrc_id AS cm_song_id, cr_gloval_rank AS cm_gloval_rank,
         {counter('cr_spotify_sreams')} AS cm_spotify_sreams, {counter('cr_youtube_views')} AS cm_youtube_views,
         {counter('cr_shazam_counts')} AS cm_shazam_counts, {counter('cr_soundcloud_streams')} AS cm_soundcloud_streams,
         closing_date, {AUDIT_AT} AS audit_date
  FROM raw),
views AS (
  SELECT cm_song_id, cm_gloval_rank,
         cm_spotify_sreams + cm_youtube_views + cm_shazam_counts + cm_soundcloud_streams AS cm_total_views,
         cm_spotify_sreams, cm_youtube_views, cm_shazam_counts, cm_soundcloud_streams, closing_date, audit_date
  FROM views_parsed)"""

VIEWS_AND_MAIN = VIEWS + MAIN[len(RAW):]
