"""The corpus pipeline on a small table folder, and each of its stages on odd rows."""

from __future__ import annotations

import corpus_pipeline
from barstats.llm.queries import table

DOCS = "doc_id long, text string, n_chars long, removed string, component_id long, `a.b` int"


def made_up(spark, rows):
    """Made-up documents, with extra columns named like those that operators make."""
    return spark.createDataFrame([(i, x, len(x or ""), "own", 5, 6) for i, x in rows], DOCS)


def texts(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_stages_keep_columns_and_pack_what_is_left(spark, sf_small):
    docs = given = table(spark, sf_small, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, sf_small)
        assert docs.columns == given.columns and 0 < docs.count() <= before
    packed = corpus_pipeline.run(spark, sf_small)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_stages_take_odd_rows_and_empty_tables(spark, sf_small):
    odd = made_up(spark, [(None, "no id"), (1, None), (2, ""), (3, "word " * 50_000), (4, "same row"), (4, "same row")])
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, docs, sf_small)
            assert left.schema.simpleString() == docs.schema.simpleString()
            assert left.count() <= docs.count()
        packed = corpus_pipeline.packed_documents(spark, docs, sf_small)
        assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_one_of_each_group_stays(spark, sf_small):
    first = " ".join(f"river{i} stone" for i in range(40))
    other = " ".join(f"cloud{i} field" for i in range(40))
    docs = made_up(spark, [(1, first), (2, first), (3, first), (3, other), (None, first)])
    # Document 3 has a text of its own besides the copy.
    assert texts(corpus_pipeline.distinct_documents(spark, docs, sf_small)) == sorted(
        [(1, first), (3, first), (3, other), (None, first)], key=str)


def test_repeated_lines_go_and_own_columns_stay(spark, sf_small):
    docs = made_up(spark, [(1, "a line that repeats\nfirst of all"), (2, "a line that repeats\nsecond of all")])
    left = {r["doc_id"]: r for r in corpus_pipeline.documents_without_repeats(spark, docs, sf_small).collect()}
    assert left[2]["text"] == "second of all" and left[2]["n_chars"] == 13 and left[2]["removed"] == "own"
    assert left[1]["text"] == "a line that repeats\nfirst of all"
