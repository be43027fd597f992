"""Queries whose result leaves a choice open, checked against brute force on the small and odd tables."""

from __future__ import annotations

import pytest

import compare
from layerkit.plans import contract_jobs, profiles, song_history, songs
from layerkit.plans import sql_snippets as S


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, compare.duck(path)


def test_dedup_keeps_one_whole_line_per_key(spark, tables):
    path, con = tables
    got = compare.spark_rows(profiles.dedup_by_isrc(spark, path))
    cols = ", ".join(songs.FEED_COLUMNS)
    lines = {
        tuple(r)
        for r in con.sql(f"SELECT delivery_id, {cols} FROM song_feed WHERE isrc IS NOT NULL AND isrc <> ''").fetchall()
    }
    keys = con.sql(
        "SELECT count(*) FROM (SELECT DISTINCT delivery_id, isrc FROM song_feed WHERE isrc IS NOT NULL AND isrc <> '')"
    ).fetchall()[0][0]
    assert len(got) == keys
    assert len({(r[1], r[songs.FEED_ALL_COLUMNS.index("isrc")]) for r in got}) == keys
    for r in got:
        assert (r[1], *r[3:]) in lines


def test_current_attributes_against_brute_force(spark, tables, tmp_path):
    path, con = tables
    sql = f"""WITH {S.MAIN}
    SELECT cm_song_id, min(closing_date), max(closing_date), count(DISTINCT closing_date)
    FROM main WHERE cm_song_id IS NOT NULL GROUP BY cm_song_id"""
    expected = {r[0]: tuple(r[1:]) for r in con.sql(sql).fetchall()}
    got = song_history.current_song_attributes(spark, path, warehouse=str(tmp_path / "wh")).collect()
    assert {r["cm_song_id"]: (r["first_seen_date"], r["last_seen_date"], r["dates_seen"]) for r in got} == expected
    attrs_sql = f"""WITH {S.MAIN}
    SELECT cm_song_id, closing_date, {", ".join(songs.SONG_ATTRIBUTES)} FROM main WHERE cm_song_id IS NOT NULL"""
    options = {}
    for r in con.sql(attrs_sql).fetchall():
        options.setdefault((r[0], r[1]), set()).add(tuple(r[2:]))
    for r in got:
        assert tuple(r[a] for a in songs.SONG_ATTRIBUTES) in options[(r["cm_song_id"], r["last_seen_date"])]


def test_layers_meet_their_declared_contracts(spark, tables):
    path, con = tables
    rows = contract_jobs.contract_drift_report(spark, path).collect()
    declared = con.sql("SELECT count(DISTINCT (contract_table, column_name)) FROM table_contracts").fetchall()[0][0]
    assert len(rows) == declared
    assert {r["status"] for r in rows} == {"ok"}
