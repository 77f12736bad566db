"""Clashing column names and session settings. All texts are made up for the tests."""

from __future__ import annotations

from parcelcast.llm import jaccard_join, line_dedup

TEXT = " ".join(f"word{k}" for k in range(60))


def test_a_column_of_any_name_survives_the_choice_of_one_copy(spark):
    rows = [(1, TEXT, "a", 5), (2, TEXT, "b", 6), (3, "another text altogether, which nobody copied", "c", 7), (4, None, "d", 8)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _row string, `_ROW_` int")
    kept = jaccard_join.keep_one_of_each(documents, jaccard_join.join_near_duplicates(documents))
    assert kept.columns == documents.columns
    assert sorted(tuple(r) for r in kept.collect()) == [rows[0], rows[2], rows[3]]


def test_removed_lines_are_counted_whatever_the_session_says(spark):
    documents = spark.createDataFrame([(1, TEXT), (2, "new\n" + TEXT), (3, None), (4, "short")], "doc_id long, text string")
    setting = "spark.sql.ansi.enabled"
    before = spark.conf.get(setting)
    try:
        for value in ("true", "false"):
            spark.conf.set(setting, value)
            found = {r["doc_id"]: r["n_removed"] for r in line_dedup.deduplicated_lines(documents).collect()}
            assert found == {1: 0, 2: 1, 3: 0, 4: 0}
    finally:
        spark.conf.set(setting, before)
