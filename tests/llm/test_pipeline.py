"""End-to-end pipeline tests on a synthetic corpus with one case targeting each stage."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.corpus import generate_text
from tests.support import make_arrow_table

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
EXTRA_COLUMNS_SCHEMA = "score int, copy_no int, dropped_lines int, row int"
ALPHABETS = {"aa": "aeiklmnst", "bb": "aeoubdgrst", "cc": "éèaioulmrç"}


def run(spark, data_dir, rows):
    schema = StructType.fromDDL(f"{CORPUS_SCHEMA}, {EXTRA_COLUMNS_SCHEMA}")
    table = make_arrow_table(
        [(*row, row[1] and len(row[1]) or None, -1, -1, -1, -1) for row in rows], schema
    )
    pq.write_table(table, data_dir / "documents.parquet")
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_applies_every_stage_and_keeps_clean_documents(spark, tokenizer, tmp_path):
    langs = {doc_id: list(ALPHABETS)[doc_id % 3] for doc_id in range(36)}
    bodies = {
        doc_id: generate_text(doc_id, 20_000 if doc_id == 5 else 150, ALPHABETS[lang])
        for doc_id, lang in langs.items()
    }
    rows = [
        (doc_id, f"{body}\nSeen {doc_id} times", langs[doc_id], None)
        for doc_id, body in bodies.items()
    ]
    rejected_rows = [
        (100, None, None, None),
        (101, "", "aa", None),
        (102, "404", "aa", None),
        (103, "ни один", None, None),
    ]
    duplicate_rows = [
        rows[4],
        (None, bodies[7], None, None),
        (104, f"{bodies[5]} tail", "cc", None),
    ]
    result = run(
        spark,
        tmp_path,
        [*rows, *rejected_rows, *duplicate_rows, (105, "Seen 9 times", "aa", None)],
    )

    copy_counts = Counter(row.doc_id for row in result)
    assert copy_counts.keys() == bodies.keys() and set(copy_counts.values()) == {1, 2}
    for row in result:
        text = rows[0][1] if row.doc_id == 0 else bodies[row.doc_id]
        assert row.ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert (row.n_chars, row.n_tokens) == (len(text), len(row.ids))
        assert (row.score, row.copy_no, row.dropped_lines, row.row) == (-1, -1, -1, -1)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run(spark, tmp_path, []) == []
