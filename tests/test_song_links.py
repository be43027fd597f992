"""Songs of linked recording codes against union-find in plain Python."""

from __future__ import annotations

import random
import unicodedata

from layerkit.plans.song_links import linked_codes


def plain_songs(lines: list[tuple]) -> set[tuple]:
    fold = lambda v: unicodedata.normalize("NFC", v or "").strip().lower()
    parent, first = {}, {}

    def find(code):
        while parent[code] != code:
            code = parent[code]
        return code

    for isrc, track, artist in lines:
        code = (isrc or "").strip().upper()
        if not code:
            continue
        parent.setdefault(code, code)
        name = (fold(track), fold(artist))
        if all(name):
            low, high = sorted((find(code), find(first.setdefault(name, code))))
            parent[high] = low
    song = {code: find(code) for code in parent}
    sizes = {s: list(song.values()).count(s) for s in set(song.values())}
    return {(code, s, sizes[s]) for code, s in song.items()}


def test_codes_link_through_shared_names(spark):
    draw = random.Random(8)
    lines = []
    for i in range(1200):
        code = draw.choice(["C{:04d}", " c{:04d} ", "C{:04d}"]).format(draw.randint(0, 900))
        # A third of all lines bear one very common name.
        track = "Intro" if i % 3 == 0 else draw.choice(["Café {}", "Café {}", "CAFÉ {} "]).format(draw.randint(0, 2000))
        lines.append((code, track, draw.choice(["One", "one ", "Two"])))
    # A chain in which only neighbours share a name, and lines without a code or a name.
    lines += [(f"Z{i:03d}", f"link {i // 2 if j else (i + 1) // 2} {j}", "x") for i in range(60) for j in (0, 1)]
    lines += [(None, "Intro", "One"), ("", "Intro", "One"), ("  ", "Intro", "One"), ("N1", None, "One"), ("N2", "Intro", " "), ("N3", "", "")]
    got = linked_codes(spark.createDataFrame([(*line, 1) for line in lines], "isrc string, track string, artist string, song_code int")).collect()
    assert len(got) == len({r.isrc for r in got}) and {tuple(r) for r in got} == plain_songs(lines)
    assert linked_codes(spark.createDataFrame([], "isrc string, track string, artist string")).collect() == []
