"""The three layer builds through real CSV, Avro and Parquet files."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from layerkit.plans import songs
from layerkit.plans.layers import read_layer, write_layer
from layerkit.sources.files import read_staging

AS_OF = dt.date(2024, 6, 1)
AUDIT = dt.datetime(2024, 6, 1, 12, 0, tzinfo=dt.timezone.utc)

# Made-up staging lines covering blanks, wide values, a future release date and odd number forms.
EDGE_FEED = [
    {"ISRC": "ZZAAA0000001", "Track": "Plain", "Release Date": "4/26/2024", "All Time Rank": "1",
     "Spotify Streams": "1,000", "YouTube Views": "2,000", "Shazam Counts": "300", "Soundcloud Streams": "40"},
    {"ISRC": "ZZAAA0000002", "Track": "Blanks, Pt. 2", "Release Date": "01/01/2024", "All Time Rank": "1,024",
     "Spotify Streams": "", "YouTube Views": "", "Shazam Counts": " ", "Soundcloud Streams": "7"},
    {"ISRC": "ZZAAA0000003", "Track": "Wide value", "Release Date": "1/1/1950", "All Time Rank": "3",
     "Spotify Streams": "4,000,000,000", "YouTube Views": "1", "Shazam Counts": "0", "Soundcloud Streams": "0"},
    {"ISRC": "ZZAAA0000004", "Track": "Wide sum", "Release Date": "6/2/2024", "All Time Rank": "4",
     "Spotify Streams": "2,000,000,000", "YouTube Views": "2,000,000,000", "Shazam Counts": "0", "Soundcloud Streams": "0"},
    {"ISRC": "ZZAAA0000005", "Track": "Odd forms", "Release Date": "2/30/2024", "All Time Rank": "5",
     "Spotify Streams": " 12 ", "YouTube Views": "1,2,3", "Shazam Counts": "-5", "Soundcloud Streams": "+5"},
]

EXPECTED = {
    "ZZAAA0000001": (dt.date(2024, 4, 26), 3110400, 1000, 2000, 300, 40, 3340),
    "ZZAAA0000002": (dt.date(2024, 1, 1), 13132800, 0, 0, 0, 7, 7),
    "ZZAAA0000003": (dt.date(1950, 1, 1), 2348352000, 4000000000, 1, 0, 0, 4000000001),
    "ZZAAA0000004": (dt.date(2024, 6, 2), -86400, 2000000000, 2000000000, 0, 0, 4000000000),
    "ZZAAA0000005": (None, None, 12, 123, -5, 5, 135),
}


def write_csv(path, rows, headers=None):
    headers = headers or songs.STAGING_HEADERS
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.DictWriter(fh, fieldnames=headers, quoting=csv.QUOTE_MINIMAL)
        w.writeheader()
        for r in rows:
            w.writerow({h: r.get(h, "") for h in headers})
    return str(path)


@pytest.fixture()
def edge_raw(spark, tmp_path):
    staging = read_staging(spark, write_csv(tmp_path / "song_data_2024-06-01.csv", EDGE_FEED))
    raw = songs.build_raw(staging, run_date="2024-06-01", audit_at=AUDIT)
    path = str(tmp_path / "raw")
    write_layer(raw, "raw", path)
    return path


def test_edge_feed_through_all_layers(spark, tmp_path, edge_raw):
    raw = read_layer(spark, "raw", edge_raw)
    assert raw.columns == songs.RAW_COLUMNS
    assert raw.count() == 5
    main_path, views_path = str(tmp_path / "main"), str(tmp_path / "views")
    write_layer(songs.build_main(raw, as_of=AS_OF, audit_at=AUDIT), "main", main_path)
    write_layer(songs.build_views(raw, audit_at=AUDIT), "views", views_path)
    main = {r["cm_song_id"]: r for r in read_layer(spark, "main", main_path).collect()}
    views = {r["cm_song_id"]: r for r in read_layer(spark, "views", views_path).collect()}
    for key, (release, age, sp, yt, sh, sc, total) in EXPECTED.items():
        assert (main[key]["cm_release_date"], main[key]["cm_song_antiquity_unix"]) == (release, age)
        v = views[key]
        assert (v["cm_spotify_sreams"], v["cm_youtube_views"], v["cm_shazam_counts"], v["cm_soundcloud_streams"]) == (sp, yt, sh, sc)
        assert v["cm_total_views"] == total
    assert views["ZZAAA0000002"]["cm_gloval_rank"] == "1,024"
    assert read_layer(spark, "views", views_path).schema == songs.VIEWS_SCHEMA


def test_columns_bind_by_header_name(spark, tmp_path):
    headers = list(reversed(songs.STAGING_HEADERS))
    staging = read_staging(spark, write_csv(tmp_path / "rev.csv", EDGE_FEED, headers))
    first = staging.where(F.col("isrc") == "ZZAAA0000001").collect()[0]
    assert first["track"] == "Plain" and first["spotify_streams"] == "1,000"


def test_missing_header_is_named(spark, tmp_path):
    headers = [h for h in songs.STAGING_HEADERS if h != "Shazam Counts"]
    with pytest.raises(ValueError, match="Shazam Counts"):
        read_staging(spark, write_csv(tmp_path / "short.csv", EDGE_FEED, headers))


def test_rerun_replaces_only_its_partition(spark, tmp_path):
    lines = spark.createDataFrame([(f"K{i}",) for i in range(5)], "isrc string")
    for c in songs.FEED_COLUMNS:
        if c != "isrc":
            lines = lines.withColumn(c, F.lit(None).cast("string"))
    path = str(tmp_path / "raw")
    write_layer(songs.build_raw(lines, run_date="2024-06-01", audit_at=AUDIT), "raw", path)
    write_layer(songs.build_raw(lines, run_date="2024-06-02", audit_at=AUDIT), "raw", path)
    write_layer(songs.build_raw(lines.limit(3), run_date="2024-06-01", audit_at=AUDIT), "raw", path)
    write_layer(songs.build_raw(lines.limit(0), run_date="2024-06-02", audit_at=AUDIT), "raw", path)
    counts = {r[0]: r[1] for r in read_layer(spark, "raw", path).groupBy("closing_date").count().collect()}
    assert counts == {"2024-06-01": 3, "2024-06-02": 5}


def test_unparseable_counter_writes_nothing(spark, tmp_path, edge_raw):
    raw = read_layer(spark, "raw", edge_raw).withColumn("cr_shazam_counts", F.lit("1.5"))
    path = str(tmp_path / "views")
    with pytest.raises(Exception, match="unparseable counter"):
        write_layer(songs.build_views(raw, audit_at=AUDIT), "views", path)
    assert read_layer(spark, "views", path).count() == 0
