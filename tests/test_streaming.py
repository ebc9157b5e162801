"""Streamed item totals over made-up feed files, with a restart, a re-sent file and two layouts."""

from __future__ import annotations

import os
import re

import pytest

from tradestar.streaming import feed_stream
from tradestar.streaming.feed_stream import (
    read_monthly_item_totals, read_streamed_silver, start_feed_to_silver, start_monthly_item_totals,
)


@pytest.fixture
def stream(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    os.mkdir(landing)

    def send(rows: list[tuple], headers: list[str]) -> dict[str, tuple[int, float]]:
        """Land one file, run until it is taken, stop, and return the totals."""
        spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h in headers)).write.mode("append").parquet(landing)
        start_monthly_item_totals(spark, landing, out, checkpoint).awaitTermination()
        return {r["anio_mes"]: (r["items"], float(r["fob"])) for r in read_monthly_item_totals(spark, out).collect()}

    return send


def test_items_count_once_across_files_restarts_and_layouts(stream):
    plain = ["despacho_cifrado", "item", "numero_subitem", "fob_dolar", "oficializacion"]
    source = ["FOB DOLAR", "OFICIALIZACION", "DESPACHO CIFRADO", " Item", "NUMERO SUBITEM"]
    first = [("A", "1", "2", "10,5", "05/01/2025"), ("A", "2", "1", "4", "05/01/2025"), (None, None, "1", "1", "05/01/2025"), ("B", "1", "1", "9", None)]
    assert stream(first, plain) == {"2025-01": (3, 15.5)}
    assert stream(first, plain) == {"2025-01": (3, 15.5)}
    # A lower sub-item of a known item, registered in another month, under the source's own headers.
    assert stream([("20", "01/02/2025", "A", "1", "1"), ("7", "01/02/2025", None, None, "3")], source) == {"2025-01": (2, 5.0), "2025-02": (1, 20.0)}


def test_a_running_stream_reads_headers_it_has_not_seen(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    os.mkdir(landing)
    query = start_monthly_item_totals(spark, landing, out, checkpoint, available_now=False, interval="1 second")
    try:
        # Made-up lines; the first header ends in a space.
        headers = ["Despacho Cifrado ", "Item", "Numero Subitem", "Fob Dolar", "Oficializacion"]
        rows = [("A", "1", "1", "10", "05/01/2025"), ("B", "1", "1", "5", "05/01/2025")]
        spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h in headers)).write.mode("append").parquet(landing)
        query.processAllAvailable()
    finally:
        query.stop()
    assert [(r["items"], float(r["fob"])) for r in read_monthly_item_totals(spark, out).collect()] == [(2, 15.0)]


def test_silver_takes_new_headers_while_running_and_no_batch_twice(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    os.mkdir(landing)

    def land(headers: list[str], *rows: tuple) -> None:
        spark.createDataFrame(list(rows), ", ".join(f"`{h}` string" for h in headers)).write.mode("append").parquet(landing)

    found = lambda: sorted((r["despacho_cifrado"], r["item"], float(r["fob_dolar"])) for r in read_streamed_silver(spark, out).collect())
    assert found() == []
    query = start_feed_to_silver(spark, landing, out, checkpoint, available_now=False, interval="1 second")
    try:
        # Made-up lines under two spellings of the headers, one line repeated.
        land(["DESPACHO CIFRADO", "ITEM", "FOB DOLAR"], ("A", "1", "10,5"), ("A", "1", "10,5"))
        query.processAllAvailable()
        land(["Fob Dolar", "Despacho Cifrado ", "Item"], ("7", "B", "2"))
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [("A", 1, 10.5), ("A", 1, 10.5), ("B", 2, 7.0)]
    assert found() == expected
    # As if the job had stopped before it noted its last batch as done.
    last = max((tmp_path / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink()
    start_feed_to_silver(spark, landing, out, checkpoint).awaitTermination()
    assert found() == expected


def test_merged_batches_cover_each_batch_once():
    for last in (0, 6, 7, 8, 63, 64, 600):
        finished = {n: str(n) for n in range(last + 1)}
        used = [int(n) for n in feed_stream.current_batches(finished, last)]
        covered = [n - i for n in used for i in range(feed_stream.batches_within(n))]
        assert sorted(covered) == list(range(last + 1))
        assert len(used) <= 7 * 4


def test_totals_over_many_batches_are_read_from_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feed_stream, "MERGED", 2)
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    os.mkdir(landing)
    assert read_monthly_item_totals(spark, out).count() == 0
    # Made-up lines: one item sent five times with ever lower sub-items, and a new one in each file.
    for n in range(5):
        rows = [("A", "1", str(9 - n), str(100 + n), "05/01/2025"), ("B", str(n), "1", "1", "05/01/2025")]
        spark.createDataFrame(rows, "despacho_cifrado string, item string, numero_subitem string, fob_dolar string, oficializacion string").coalesce(1).write.mode("append").parquet(landing)
    start_monthly_item_totals(spark, landing, out, checkpoint, max_files_per_trigger=1).awaitTermination()
    finished = feed_stream.finished_batches(spark, out)
    assert sorted(finished) == [0, 1, 2, 3, 4]
    assert feed_stream.current_batches(finished, 4) == [finished[4], finished[3]]
    assert [(r["items"], float(r["fob"])) for r in read_monthly_item_totals(spark, out).collect()] == [(6, 109.0)]


def test_best_lines_are_sent_as_one_tuple_each(spark):
    # Made-up lines: nulls come last, and equal sub-items are told apart by file, then amount.
    rows = [
        ("A", 1, None, "1.csv", 1, 1, "2025-01"), ("A", 1, 2, "2.csv", 5, 1, "2025-02"), ("A", 1, 2, "1.csv", 7, None, None),
        ("A", 1, 2, "1.csv", 7, 3, "2025-03"), (None, 1, None, None, None, None, None), (None, 1, None, None, 4, None, "2025-01"),
    ]
    schema = "despacho_cifrado string, item int, numero_subitem int, source_file string, fob_dolar int, iva int, anio_mes string"
    best = feed_stream.best_lines(spark.createDataFrame(rows, schema))
    assert {tuple(r) for r in best.collect()} == {rows[3], rows[5]}
    plan = spark._jvm.PythonSQLUtils.explainString(best._jdf.queryExecution(), "formatted")
    # The two keys and one tuple; a second copy of the line would be sorted and sent as well.
    assert set(re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)) == {"3"}
