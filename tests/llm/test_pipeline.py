"""The corpus pipeline on a small corpus with one of everything it removes."""

import os
import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")
pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder of tokenizers")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of and house garden with quiet when she came back some bread for their dinner road river in a light".split()


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_each_stage_removes_its_own(spark, scratch):
    choose = random.Random(15)
    texts = [" ".join(choose.choices(WORDS, k=300)) for _ in range(60)]
    good = [(i, text, "en", "web", None) for i, text in enumerate(texts)]
    # Made-up texts: another language, no text, junk, copies with other white space, near copies, a repeated row.
    bad = [
        (100, "\u044d\u0442\u043e \u0431\u044b\u043b \u0432\u0435\u0447\u0435\u0440 " * 30, None, "web", None),
        (101, None, "en", "web", None),
        (102, "the light " * 40, "en", "web", None),
        (103, texts[5].replace(" ", "\n"), "en", "web", None),
        (104, texts[6] + " end", "en", None, 1),
        (7, texts[7], "en", "web", None),
    ]
    packed = pipeline.run(spark, write(spark, scratch, good + bad)).collect()
    assert {row.doc_id for row in packed} == set(range(60))
    assert all(row.offset + row.length <= 1024 for row in packed)


def test_an_empty_corpus(spark, scratch):
    assert pipeline.run(spark, write(spark, scratch, [])).count() == 0
