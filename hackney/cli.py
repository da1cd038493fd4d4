"""Command-line entry point: run one job over a tables folder and write its result.

Batch jobs::

    python -m hackney.cli batch terminal_hourly_counts --tables /data/rides --output /data/out/thc

Stream jobs (input and checkpoint locations are arguments; re-running the same command
resumes from the checkpoint)::

    python -m hackney.cli stream stream_terminal_hourly_counts --input /landing/rides \
        --zones /data/rides/terminals.parquet --checkpoint /chk/thc --output /data/out/thc
"""

from __future__ import annotations

import argparse
import inspect

from hackney.plans import airport, places, quality, search, taxis, trips, words
from hackney.session import build_session

BATCH_MODULES = (airport, places, quality, search, taxis, trips, words)

# Stream jobs: (module, function, takes the zones table, takes an end-of-input flag).
STREAM_JOBS = {
    "stream_terminal_hourly_counts": ("hackney.streaming.rides", "stream_terminal_hourly_counts", True, True),
    "stream_busiest_terminal": ("hackney.streaming.rides", "stream_busiest_terminal", True, True),
    "stream_cell_window_counts": ("hackney.streaming.rides", "stream_cell_window_counts", False, True),
    "stream_popular_places": ("hackney.streaming.rides", "stream_popular_places", False, True),
    "stream_terminal_events": ("hackney.streaming.rides", "stream_terminal_events", True, False),
    "stream_ride_event_dedup": ("hackney.streaming.rides", "stream_ride_event_dedup", False, False),
    "stream_late_ride_events": ("hackney.streaming.rides", "stream_late_ride_events", False, True),
    "stream_long_ride_alerts": ("hackney.streaming.alerts", "stream_long_ride_alerts", False, True),
    "stream_trending_words": ("hackney.streaming.words", "stream_trending_words", False, False),
    "stream_word_totals": ("hackney.streaming.words", "stream_word_totals", False, False),
    "running_word_count": ("hackney.streaming.words", "running_word_count", False, False),
    "stream_hourly_word_counts": ("hackney.streaming.words", "stream_hourly_word_counts", False, True),
}


def batch_jobs() -> dict:
    jobs = {}
    for module in BATCH_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables"] and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def _params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs or []:
        key, value = pair.split("=", 1)
        for cast in (int, float):
            try:
                value = cast(value)
                break
            except ValueError:
                continue
        out[key] = value
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hackney")
    sub = parser.add_subparsers(dest="mode", required=True)
    b = sub.add_parser("batch", help="run a batch job and write its result")
    b.add_argument("job", choices=sorted(batch_jobs()))
    b.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    b.add_argument("--output", required=True, help="result table location (parquet)")
    b.add_argument("--param", action="append", help="job parameter as name=value, e.g. threshold=25")
    b.add_argument("--save-mode", default="errorifexists", help="save mode of the result table")
    s = sub.add_parser("stream", help="run a stream job until its available input is consumed, or until it is stopped")
    s.add_argument("job", choices=sorted(STREAM_JOBS) + ["stream_ride_event_validation", "ride_stream_ingest", "stream_busiest_terminal_from_files"])
    s.add_argument("--input", required=True, help="folder where input files arrive")
    s.add_argument("--checkpoint", required=True, help="checkpoint folder (progress and state)")
    s.add_argument("--output", required=True, help="result table location")
    s.add_argument("--zones", help="terminals table (zone jobs)")
    s.add_argument("--quarantine", help="quarantine table (validation and ingest jobs)")
    s.add_argument("--max-files-per-trigger", type=int, default=None)
    s.add_argument("--param", action="append", help="job parameter as name=value, e.g. delay_seconds=120")
    s.add_argument("--keep-open", action="store_true", help="input has not ended: leave the last windows open")
    s.add_argument("--every", help="keep running and look for new files this often, e.g. '10 seconds'")
    args = parser.parse_args(argv)

    spark = build_session("hackney-" + args.job)
    if args.mode == "batch":
        df = batch_jobs()[args.job](spark, args.tables, **_params(args.param))
        df.write.mode(args.save_mode).parquet(args.output)
        return
    kwargs = {"max_files_per_trigger": args.max_files_per_trigger, "every": args.every, **_params(args.param)}
    if args.job == "stream_busiest_terminal_from_files":
        from hackney.streaming.delivered import stream_busiest_terminal_from_files

        stream_busiest_terminal_from_files(spark, args.input, args.zones, args.checkpoint, args.output, args.quarantine, **kwargs)
        return
    if args.job == "stream_ride_event_validation":
        from hackney.streaming.rides import stream_ride_event_validation

        stream_ride_event_validation(spark, args.input, args.checkpoint, args.quarantine, args.output, **kwargs)
        return
    if args.job == "ride_stream_ingest":
        from hackney.streaming.ingest import ride_stream_ingest

        ride_stream_ingest(spark, args.input, args.checkpoint, args.output, args.quarantine, **kwargs)
        return
    import importlib

    module, name, needs_zones, closes_input = STREAM_JOBS[args.job]
    fn = getattr(importlib.import_module(module), name)
    if closes_input:
        kwargs["end_of_input"] = not args.keep_open
    if needs_zones:
        fn(spark, args.input, args.zones, args.checkpoint, args.output, **kwargs)
    else:
        fn(spark, args.input, args.checkpoint, args.output, **kwargs)

if __name__ == "__main__":
    main()
