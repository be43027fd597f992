"""Recording codes that belong to one song.

A song is released under several codes: on a single, an album, a re-release.  Codes
that share a track and artist name are linked, and all codes connected by
links make up a song.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.functions.text import nfc_lower_trim, upper_trim
from layerkit.operators.components import connected_components
from layerkit.sources import feed
from layerkit.sources.storage import stored


def linked_codes(lines: DataFrame) -> DataFrame:
    """One row per recording code of ``lines`` (isrc, track, artist): isrc, song_code, codes_in_song.

    Each code of a name is linked to the name's smallest code, so a name that
    millions of codes share costs one link a code, not one a pair.  Names are folded on
    distinct lines only.
    """
    code = upper_trim("isrc").alias("isrc")
    folded = lines.select("isrc", "track", "artist").distinct().select(
        code, nfc_lower_trim("track").alias("track"), nfc_lower_trim("artist").alias("artist")
    )
    names = stored(folded.where("isrc <> ''").distinct(), "song-names")
    named = names.where("track <> '' AND artist <> ''")
    shared = named.groupBy("track", "artist").agg(F.min("isrc").alias("b"), F.max("isrc").alias("_last")).where("b <> _last")
    links = named.join(shared, ["track", "artist"]).select(F.col("isrc").alias("a"), "b")
    roots = connected_components(links)
    codes = names.select("isrc").distinct().join(roots, F.col("isrc") == F.col("node"), "left")
    songs = codes.select("isrc", F.coalesce("root", "isrc").alias("song_code"))
    return songs.join(songs.groupBy("song_code").agg(F.count(F.lit(1)).alias("codes_in_song")), "song_code").select(
        "isrc", "song_code", "codes_in_song"
    )


def link_song_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The song of every recording code in the current files."""
    return linked_codes(feed.current_lines(spark, tables_dir))
