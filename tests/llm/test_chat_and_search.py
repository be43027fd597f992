"""Chat formatting round trips and exact vector search, against plain Python."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from layerkit.llm import chat_format, topk_search


def test_conversations_read_back_what_was_written(spark):
    draw = random.Random(5)
    # Made-up turns that imitate the marks of the template, escaped or not.
    parts = ["[INST]", "[/INST]", "</s>", "<s>", "\\", "\\\\", " ", "[SAY]", "[ROLE] ", "[/SYS]", "hi", "\n", "é😀"]
    text = lambda: draw.choice([None, "", "".join(draw.choice(parts) for _ in range(draw.randint(0, 12)))])
    roles = ["user", "assistant", "system", "tool", None, "[SAY] odd", "back\\"]
    turns = [(c, t, draw.choice(roles), text(), 1) for c in range(60) for t in range(draw.randint(1, 9))]
    rows = chat_format.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, rows int")).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert len(rows) == 60
    for r in rows:
        own = [(role or "", text or "") for c, _, role, text, _ in turns if c == r.conv_id]
        assert r.n_turns == len(own)
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in own))
        assert r.loss_sha256 == sha("".join(text for role, text in own if role == "assistant"))


def test_very_long_runs_of_marks_and_backslashes_read_back(spark):
    # Made up: texts that are nothing but backslashes or marks, and both.
    texts = ["\\" * 1_000_000, "[/INST]" * 300_000, "\\[INST]" * 100_000 + "\\" * 100_000]
    rows = chat_format.conversation_digests(
        spark.createDataFrame([(i, 0, "user", t) for i, t in enumerate(texts)], "conv_id long, turn int, role string, text string")
    ).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert {r.conv_id: r.turns_sha256 for r in rows} == {i: sha(f"user\n{t}\n") for i, t in enumerate(texts)}


def test_search_matches_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 3)
    monkeypatch.setattr(topk_search, "CANDIDATE_BLOCK", 40)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-2, 3, (300, 6)) / 256  # few values: many ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(300, None, 0), (350, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (301, [float("nan")] * 6, 0), (7, vectors[7].tolist(), 0)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int").write.parquet(str(tmp_path / "embeddings.parquet"))
    whole = np.floor(vectors.astype(np.float32).astype(float) * 256)
    expected = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)}
    assert {tuple(r) for r in topk_search.nearest_vectors(spark, str(tmp_path)).collect()} == expected
