"""Helpers for stream tests: input files that arrive one after another, and jobs that keep running."""

from __future__ import annotations

import threading
import time

from hackney.streaming import fs
from tests.rows import feed_df, rides_df


def deliver_frame(df, folder, number):
    """One parquet file with the rows of ``df``, newer than the files before it."""
    spark = df.sparkSession
    df.coalesce(1).write.parquet(f"{folder}-{number}")
    part = next(n for n in fs.list_names(spark, f"{folder}-{number}") if n.startswith("part-"))
    fs.mkdirs(spark, folder)
    fs.rename(spark, f"{folder}-{number}/{part}", f"{folder}/{number}.parquet")
    fs.set_mtime(spark, f"{folder}/{number}.parquet", 1_600_000_000_000 + number * 1000)


def deliver(spark, folder, number, rows):
    deliver_frame(rides_df(spark, rows), folder, number)


def deliver_lines(spark, folder, number, lines, start):
    deliver_frame(feed_df(spark, lines, start), folder, number)


def in_two_runs(spark, folder, deliveries, run):
    """Deliver half of the files, ``run(False)``, deliver the rest, and ``run(True)`` to the end of input."""
    half = len(deliveries) // 2
    for n, rows in enumerate(deliveries):
        if n == half:
            run(False)
        deliver(spark, folder, n, rows)
    run(True)


def while_running(spark, job, check, seconds=120):
    """Start ``job``, wait until ``check()`` is true, stop the job, and return what it raised."""
    raised = []

    def run():
        try:
            job()
        except Exception as error:
            raised.append(error)

    before = {q.id for q in spark.streams.active}
    thread = threading.Thread(target=run)
    thread.start()
    try:
        until = time.monotonic() + seconds
        while not check():
            assert thread.is_alive(), raised
            assert time.monotonic() < until, "nothing was written while the stream ran"
            time.sleep(0.5)
    finally:
        for query in spark.streams.active:
            if query.id not in before:
                query.stop()
        thread.join(60)
    assert not thread.is_alive()
    return raised
