"""The corpus pipeline from raw documents to token ids, on the small tables."""

from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline
from layerkit.llm import byte_bpe


def test_each_stage_keeps_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    source = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*source.columns, "token_ids"]
    rows, texts = result.collect(), {r.doc_id: r.text for r in source.collect()}
    taken = Counter(r.doc_id for r in rows)
    assert taken.keys() <= texts.keys() and max(taken.values()) <= 3 and len(taken) > 0.3 * len(texts)
    # No text is left twice under different ids.
    assert len({r.text for r in rows}) == len(taken)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE), "rb") as file:
        codec = byte_bpe._codec(file.read())
    for r in rows:
        assert codec.decode_bytes(r.token_ids).decode() == (r.text or "") and r.n_chars == len(r.text or "")
    # Texts without personal data pass unchanged.
    plain = {i: t for i, t in texts.items() if i in taken and not any(c in t for c in "@0123456789")}
    assert plain and all(r.text == plain[r.doc_id] for r in rows if r.doc_id in plain)
