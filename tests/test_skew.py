"""Skewed made-up feed: one artist and one file hold a third of all lines."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from layerkit.plans import profiles, songs


@pytest.fixture(scope="module")
def skewed_feed(tmp_path_factory):
    # Invented feed lines; the hot artist and file, repeats and blank keys are made up for the test.
    rng = random.Random(11)
    folder = tmp_path_factory.mktemp("skewed")
    deliveries = [(1, "2024-05-01"), (2, "2024-05-02"), (3, "2024-05-03")]
    rows = []
    for i in range(900):
        delivery, run_date = deliveries[0] if i < 300 else deliveries[1 + i % 2]
        artist = "Hot Artist" if i % 3 == 0 else f"Artist {rng.randint(1, 40)}"
        isrc = None if i % 97 == 0 else ("" if i % 89 == 0 else f"ZZ{rng.randint(1, 120):010d}")
        line = {c: None for c in songs.FEED_COLUMNS}
        line.update(
            artist=artist,
            isrc=isrc,
            spotify_streams=f"{rng.randint(0, 10**9):,}",
            youtube_views=str(rng.randint(0, 10**6)),
            shazam_counts=" " if i % 5 == 0 else str(rng.randint(0, 999)),
            soundcloud_streams=None,
        )
        rows.append({"run_date": run_date, "delivery_id": delivery,
                     "received_at": dt.datetime(2024, 5, delivery + 1, 3, tzinfo=dt.timezone.utc), **line})
    feed = pd.DataFrame(rows)[songs.FEED_ALL_COLUMNS]
    pq.write_table(pa.Table.from_pandas(feed, preserve_index=False), folder / "song_feed.parquet", coerce_timestamps="us")
    dels = pd.DataFrame(
        [{"delivery_id": d, "run_date": r, "file_name": f"song_data_{r}.csv",
          "received_at": dt.datetime(2024, 5, d + 1, 3, tzinfo=dt.timezone.utc)} for d, r in deliveries]
    )
    pq.write_table(pa.Table.from_pandas(dels, preserve_index=False), folder / "feed_deliveries.parquet", coerce_timestamps="us")
    return str(folder), feed


def _plays(row):
    def parse(v):
        return 0 if v is None or v.strip() == "" else int(v.replace(",", "").strip())

    return sum(parse(row[c]) for c in ("spotify_streams", "youtube_views", "shazam_counts", "soundcloud_streams"))


def test_frequencies_in_the_large_file(spark, skewed_feed):
    folder, feed = skewed_feed
    keyed = feed[feed["isrc"].notna() & (feed["isrc"] != "")]
    counts = keyed.groupby(["delivery_id", "isrc"]).size().reset_index(name="n")
    counts = counts.sort_values(["delivery_id", "n", "isrc"], ascending=[True, False, True])
    counts["rank"] = counts.groupby("delivery_id").cumcount() + 1
    expected = sorted(zip(counts["delivery_id"], counts["isrc"], counts["n"], counts["rank"]))
    got = sorted(
        (r["delivery_id"], r["isrc"], r["line_count"], r["frequency_rank"])
        for r in profiles.isrc_frequencies(spark, folder).collect()
    )
    assert got == expected
    top = profiles.top_isrc_frequencies(spark, folder).collect()
    assert sorted((r["delivery_id"], r["isrc"], r["line_count"], r["frequency_rank"]) for r in top) == [
        e for e in expected if e[3] <= 20
    ]
