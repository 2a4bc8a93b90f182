"""Exact deduplication against the reference SQL and over several loads of one index."""

from __future__ import annotations

from painel.llm import digests
from tests.oracle import assert_matches_sql

SCHEMA = "doc_id long, text string, kept string"


def test_stored_documents_match_sql(spark, odd, sf001):
    for folder in (sf001, odd):
        assert_matches_sql(digests.documents_once(spark, folder), folder, digests.DOCUMENTS_ONCE_SQL)


def test_later_loads_keep_what_the_index_has(spark, scratch_dir):
    """Made-up texts: NULL, empty, repeated rows, ties, a very long one and a clashing column."""
    long = "word " * 400_000
    first = [(5, "a b", "x"), (3, "ab", "x"), (9, "a\tb", "x"), (None, None, "x"), (7, " \n", "x"), (8, long, "x"), (6, "é", "x"), (6, "é", "x")]
    second = [(1, "a  b", "x"), (2, "new", "x"), (4, "", "x"), (2, "n ew", None)]
    index = digests.open_index(spark, f"{scratch_dir}/index", "digests_of_loads", 3)

    def load(rows: list) -> list:
        found = digests.deduplicate(spark.createDataFrame(rows, SCHEMA), index).collect()
        return sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found), key=repr)

    expected = [
        (3, 5, 3, False), (5, 5, 3, True), (6, 6, 2, False), (6, 6, 2, True), (7, 7, 2, True), (8, 8, 1, True), (9, 5, 3, False), (None, 7, 2, False)]
    assert load(first) == expected
    assert load(second) == [(1, 5, 1, False), (2, 2, 2, False), (2, 2, 2, True), (4, 7, 1, False)]
    assert load(first) == expected and spark.table(index).count() == 5
    assert load([]) == []
    spark.sql(f"DROP TABLE {index}")
    again = digests.open_index(spark, f"{scratch_dir}/index", "digests_reopened", 3)
    assert spark.table(again).count() == 5


def test_the_index_is_merged_without_a_shuffle(spark, scratch_dir):
    index = digests.open_index(spark, f"{scratch_dir}/index", "digests_merged", 4)
    digests.deduplicate(spark.createDataFrame([(1, "a", "x")], SCHEMA), index)
    groups = spark.createDataFrame([(b"a",)], "digest binary")
    plan = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1
