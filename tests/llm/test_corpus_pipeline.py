"""Every stage of the corpus pipeline on odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.test_operators import ODD_TEXTS

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, fingerprint string, row int, size int, "
          "measures int, copies int, key int, ids int")


def _documents(spark):
    draw = random.Random(11)
    prose = lambda: " ".join("".join(draw.choices("aeinorst", k=draw.randint(3, 7))) for _ in range(60))
    texts = ODD_TEXTS + [prose() for _ in range(30)]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "x", 1, 2, 3, 4, 5, 6)
            for i, t in enumerate(texts)]
    no_id = (None, texts[-1], *rows[-1][2:])
    return spark.createDataFrame([*rows, rows[-1], rows[-2], no_id, no_id], SCHEMA)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=lambda stage: stage.__name__)
def test_stage_takes_odd_rows_and_none(spark, small_dir, stage):
    documents = _documents(spark)
    result = stage(spark, documents, small_dir)
    rows = result.collect()
    assert rows and stage(spark, documents.limit(0), small_dir).count() == 0
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert result.columns == documents.columns
    if stage is corpus_pipeline.drop_near_duplicates:
        ids = [row.doc_id for row in rows]
        assert len(ids) == len(set(ids)) and None not in ids and ids.count(0) == 1 and 1 not in ids
    if stage is corpus_pipeline.encode:
        other = {row.doc_id for row in rows if not row.same_text}
        assert len(rows) == documents.count() and other == {ODD_TEXTS.index(t) for t in ODD_TEXTS if "▁" in (t or "")}
