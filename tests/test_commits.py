"""Exactly-once batch commits and the table of word totals."""

from hackney.streaming.commit import commit_batch, is_committed
from hackney.streaming.words import TotalsUpsert, stream_word_totals
from tests.rows import feed_df


def test_a_batch_is_committed_once(spark, tmp_path):
    table = str(tmp_path / "t")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert commit_batch(df, table, 3) is True
    assert commit_batch(spark.createDataFrame([(9,)], "x int"), table, 3) is False  # a replay writes nothing
    assert is_committed(df, table, 3) and not is_committed(df, table, 4)
    assert sorted(r["x"] for r in spark.read.parquet(table).collect()) == [1, 2]


def totals(spark, table):
    return sorted((r["word"], r["word_count"]) for r in spark.read.parquet(table).collect())


def test_totals_hold_one_row_a_word_after_every_batch_and_restart(spark, tmp_path):
    table = str(tmp_path / "totals")
    batch = lambda *rows: spark.createDataFrame(rows, "word string, word_count long")
    writer = TotalsUpsert(table)
    writer(batch(("to", 2), ("be", 1)), 0)
    writer(batch(("to", 5)), 1)
    assert totals(spark, table) == [("be", 1), ("to", 5)]
    writer(batch(("see", 1), ("be", 3)), 2)
    # stopped between hiding the old table and showing the new one: the batch is repeated by a new run
    (tmp_path / "totals" / "batch=000000000002").rename(tmp_path / "totals" / "_before-000000000002")
    TotalsUpsert(table)(batch(("not", 1), ("be", 4)), 3)
    TotalsUpsert(table)(batch(("not", 1), ("be", 4)), 3)
    assert totals(spark, table) == [("be", 4), ("not", 1), ("see", 1), ("to", 5)]


def test_totals_stream_resumes_with_files_that_arrive_later(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    for lines, expected in ((["To be", "or not"], [("be", 1), ("not", 1), ("or", 1), ("to", 1)]),
                            (["to see"], [("be", 1), ("not", 1), ("or", 1), ("see", 1), ("to", 2)])):
        feed_df(spark, lines).write.mode("append").parquet(landing)
        stream_word_totals(spark, landing, str(tmp_path / "ck"), out, max_files_per_trigger=1)
        assert totals(spark, out) == expected
