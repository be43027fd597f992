"""The song-statistics pipeline: table definitions and the three layer builds.

staging (29 strings) -> raw (31 columns, Avro) -> main (11, Parquet)
                                               -> views (9, Parquet)

Each build is a single ``select`` over its input: no shuffle, no Python
evaluation, and column pruning reaches the scan.  Builds do no I/O; the load
jobs in ``layerkit.plans.loads`` read and write the tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from layerkit.functions.counters import parse_grouped_int, row_total
from layerkit.functions.dates import age_seconds, normalize_date, parse_date
from layerkit.functions.text import empty_to_null
from layerkit.sources.files import PARTITION_COLUMN

# Staging file headers, in file order, with the column names the feed table
# uses for them and the raw-layer column each one becomes.  The raw names
# keep their historical spellings ("gloval", "sreams"): they are the interface.
STAGING_LAYOUT = [
    ("Track", "track", "cr_track_name"),
    ("Album Name", "album_name", "cr_album_name"),
    ("Artist", "artist", "cr_artist_name"),
    ("Release Date", "release_date", "cr_release_date"),
    ("ISRC", "isrc", "cr_isrc_id"),
    ("All Time Rank", "all_time_rank", "cr_gloval_rank"),
    ("Track Score", "track_score", "cr_track_score"),
    ("Spotify Streams", "spotify_streams", "cr_spotify_sreams"),
    ("Spotify Playlist Count", "spotify_playlist_count", "cr_spotify_playlist_n"),
    ("Spotify Playlist Reach", "spotify_playlist_reach", "cr_spotify_playlist_r"),
    ("Spotify Popularity", "spotify_popularity", "cr_spotify_popularity"),
    ("YouTube Views", "youtube_views", "cr_youtube_views"),
    ("YouTube Likes", "youtube_likes", "cr_youtube_likes"),
    ("TikTok Posts", "tiktok_posts", "cr_tiktok_posts"),
    ("TikTok Likes", "tiktok_likes", "cr_tiktok_likes"),
    ("TikTok Views", "tiktok_views", "cr_tiktok_views"),
    ("YouTube Playlist Reach", "youtube_playlist_reach", "cr_youtube_playlist_r"),
    ("Apple Music Playlist Count", "apple_music_playlist_count", "cr_applemusic_playlist_c"),
    ("AirPlay Spins", "airplay_spins", "cr_airplay_streams"),
    ("SiriusXM Spins", "siriusxm_spins", "cr_siriusxm_streams"),
    ("Deezer Playlist Count", "deezer_playlist_count", "cr_deezer_playlist_c"),
    ("Deezer Playlist Reach", "deezer_playlist_reach", "cr_deezer_playlist_r"),
    ("Amazon Playlist Count", "amazon_playlist_count", "cr_amazon_playlist_c"),
    ("Pandora Streams", "pandora_streams", "cr_pandora_streams"),
    ("Pandora Track Stations", "pandora_track_stations", "cr_pandora_posts"),
    ("Soundcloud Streams", "soundcloud_streams", "cr_soundcloud_streams"),
    ("Shazam Counts", "shazam_counts", "cr_shazam_counts"),
    ("TIDAL Popularity", "tidal_popularity", "cr_tidal_popularity"),
    ("Explicit Track", "explicit_track", "cr_explicit_content"),
]

STAGING_HEADERS = [h for h, _, _ in STAGING_LAYOUT]
FEED_COLUMNS = [f for _, f, _ in STAGING_LAYOUT]
RAW_BUSINESS_COLUMNS = [r for _, _, r in STAGING_LAYOUT]
FEED_KEY = "isrc"
RAW_KEY = "cr_isrc_id"
MASTER_KEY = "cm_song_id"

# Delivery bookkeeping columns that precede the business columns in the feed table.
FEED_META_COLUMNS = ["run_date", "delivery_id", "received_at"]
FEED_ALL_COLUMNS = FEED_META_COLUMNS + FEED_COLUMNS

# The 21 platform figures, spotify_streams through tidal_popularity.
PLATFORM_FIGURES = FEED_COLUMNS[FEED_COLUMNS.index("spotify_streams"):FEED_COLUMNS.index("explicit_track")]

# The four counters that make up a song's plays: (feed column, raw column, views column, platform).
COUNTED_PLATFORMS = [
    ("spotify_streams", "cr_spotify_sreams", "cm_spotify_sreams", "spotify"),
    ("youtube_views", "cr_youtube_views", "cm_youtube_views", "youtube"),
    ("shazam_counts", "cr_shazam_counts", "cm_shazam_counts", "shazam"),
    ("soundcloud_streams", "cr_soundcloud_streams", "cm_soundcloud_streams", "soundcloud"),
]

# Main master: raw column -> main column, in output order (the age is added after).
MAIN_FROM_RAW = [
    ("cr_isrc_id", "cm_song_id"),
    ("cr_track_name", "cm_track_name"),
    ("cr_album_name", "cm_album_name"),
    ("cr_artist_name", "cm_artist_name"),
    ("cr_release_date", "cm_release_date"),
    ("cr_gloval_rank", "cm_gloval_rank"),
    ("cr_track_score", "cm_track_score"),
    ("cr_explicit_content", "cm_explicit_content"),
]

# Attributes that describe a song (as opposed to its counters and rank).
SONG_ATTRIBUTES = ["cm_track_name", "cm_album_name", "cm_artist_name", "cm_release_date", "cm_explicit_content"]

RAW_COLUMNS = RAW_BUSINESS_COLUMNS + [PARTITION_COLUMN, "audit_date"]
MAIN_COLUMNS = [m for _, m in MAIN_FROM_RAW] + ["cm_song_antiquity_unix", PARTITION_COLUMN, "audit_date"]
VIEWS_COLUMNS = [
    "cm_song_id",
    "cm_gloval_rank",
    "cm_total_views",
    "cm_spotify_sreams",
    "cm_youtube_views",
    "cm_shazam_counts",
    "cm_soundcloud_streams",
    PARTITION_COLUMN,
    "audit_date",
]

RAW_SCHEMA = StructType(
    [StructField(c, StringType()) for c in RAW_BUSINESS_COLUMNS]
    + [StructField(PARTITION_COLUMN, StringType()), StructField("audit_date", TimestampType())]
)
MAIN_SCHEMA = StructType(
    [StructField(m, DateType() if m == "cm_release_date" else StringType()) for _, m in MAIN_FROM_RAW]
    + [
        StructField("cm_song_antiquity_unix", LongType()),
        StructField(PARTITION_COLUMN, StringType()),
        StructField("audit_date", TimestampType()),
    ]
)
VIEWS_SCHEMA = StructType(
    [StructField("cm_song_id", StringType()), StructField("cm_gloval_rank", StringType())]
    + [StructField(c, LongType()) for c in VIEWS_COLUMNS[2:7]]
    + [StructField(PARTITION_COLUMN, StringType()), StructField("audit_date", TimestampType())]
)
LAYER_SCHEMAS = {"raw": RAW_SCHEMA, "main": MAIN_SCHEMA, "views": VIEWS_SCHEMA}


def stamp(value: dt.datetime | Column | None) -> Column:
    """The load stamp: the query's clock, a pinned instant, or a per-row column."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def _run_date(value: str | Column | None, default: str) -> Column:
    if value is None:
        return F.col(default)
    if isinstance(value, Column):
        return value
    return F.lit(value)


def staging_from_csv(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bind a staging file's columns by header name to the feed's column names.

    A file whose columns come in another order maps correctly; a missing
    header is an error naming it.  Columns named in ``keep`` come first, as they are.
    """
    missing = [h for h in STAGING_HEADERS if h not in df.columns]
    if missing:
        raise ValueError(f"staging file lacks columns: {missing}")
    return df.select(*keep, *[F.col(f"`{h}`").alias(f) for h, f, _ in STAGING_LAYOUT])


def build_raw(lines: DataFrame, run_date: str | Column | None = None, audit_at=None) -> DataFrame:
    """Staging lines (feed column names) -> the 31 raw columns.

    Every line is kept, including NULL and repeated keys.  Values are copied
    byte for byte except that an empty field becomes NULL and the release
    date is rewritten from month/day/year to ISO (NULL when invalid).
    ``run_date=None`` takes each line's own ``run_date`` as ``closing_date``.
    """
    out = []
    for _, feed_col, raw_col in STAGING_LAYOUT:
        value = empty_to_null(feed_col)
        if feed_col == "release_date":
            value = normalize_date(value)
        out.append(value.alias(raw_col))
    out.append(_run_date(run_date, "run_date").alias(PARTITION_COLUMN))
    out.append(stamp(audit_at).alias("audit_date"))
    return lines.select(*out)


def build_main(raw: DataFrame, as_of=None, audit_at=None, run_date: str | Column | None = None) -> DataFrame:
    """Raw rows -> the 11 main columns: attributes, release date and age in seconds."""
    cols = []
    for raw_col, main_col in MAIN_FROM_RAW:
        value = parse_date(raw_col) if main_col == "cm_release_date" else F.col(raw_col)
        cols.append(value.alias(main_col))
    release = parse_date("cr_release_date")
    cols.append(age_seconds(release, as_of).alias("cm_song_antiquity_unix"))
    cols.append(_run_date(run_date, PARTITION_COLUMN).alias(PARTITION_COLUMN))
    cols.append(stamp(audit_at).alias("audit_date"))
    return raw.select(*cols)


def parsed_counters(raw: DataFrame, on_error: str = "raise") -> list[Column]:
    """The four counted platforms of a raw frame, parsed to 64-bit integers."""
    return [parse_grouped_int(r, on_error=on_error, label=r).alias(v) for _, r, v, _ in COUNTED_PLATFORMS]


def build_views(raw: DataFrame, audit_at=None, run_date: str | Column | None = None, on_error: str = "raise") -> DataFrame:
    """Raw rows -> the 9 views columns: four parsed counters and their total.

    An unparseable counter fails the query with the offending value (or gives
    NULL with ``on_error="null"``).
    """
    parsed = raw.select(
        F.col(RAW_KEY).alias("cm_song_id"),
        F.col("cr_gloval_rank").alias("cm_gloval_rank"),
        *parsed_counters(raw, on_error),
        _run_date(run_date, PARTITION_COLUMN).alias(PARTITION_COLUMN),
        stamp(audit_at).alias("audit_date"),
    )
    total = row_total(*[v for _, _, v, _ in COUNTED_PLATFORMS]).alias("cm_total_views")
    return parsed.select("cm_song_id", "cm_gloval_rank", total, *VIEWS_COLUMNS[3:])


def line_total(on_error: str = "raise") -> Column:
    """A feed line's plays: the sum of its four parsed counters (feed column names)."""
    return row_total(*[parse_grouped_int(f, on_error=on_error, label=f) for f, _, _, _ in COUNTED_PLATFORMS])


def filter_snapshot(df: DataFrame, run_date: str) -> DataFrame:
    """Rows of one ``closing_date``, compared as text; prunes partitions on a scan."""
    return df.where(F.col(PARTITION_COLUMN) == F.lit(run_date))
