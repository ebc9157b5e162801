"""CSV feed reading: layouts aligned by name, malformed rows, text that must survive.

All rows are made up for the test.
"""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from tradestar.sources.feed import FeedError, csv_lines, read_feed_tables, scan_csv_batch


def _write(folder: Path, name: str, text: str) -> str:
    path = folder / name
    path.write_bytes(text.encode("cp1252"))
    return str(path)


def test_layouts_align_by_name_and_odd_text_survives(spark, tmp_path):
    first = _write(
        tmp_path,
        "2025_01.csv",
        'DESPACHO CIFRADO,ITEM,MERCADERIA\r\n'
        'A,1,"two\nlines"\r\n'
        'B,2,"say ""hi"""\r\n'
        'C,3,"ends with \\"\r\n'
        'D,4,precio € 5\r\n'
        'E,5,x,EXTRA\r\n'
        'F\r\n',
    )
    second = _write(tmp_path, "2026_01.csv", "Item,Despacho Cifrado ,Observaciones\r\n7,G,nota\r\n")
    df = scan_csv_batch(spark, [first, second])
    rows = {r.despacho_cifrado: r for r in df.collect()}
    assert set(df.columns) == {"despacho_cifrado", "item", "mercaderia", "observaciones", "source_file"}
    assert rows["A"].mercaderia == "two\nlines"
    assert rows["B"].mercaderia == 'say "hi"'
    assert rows["C"].mercaderia == "ends with \\"
    assert rows["D"].mercaderia == "precio € 5"
    assert "E" not in rows
    assert rows["F"].item is None
    assert rows["G"].item == "7" and rows["G"].observaciones == "nota" and rows["G"].mercaderia is None
    assert rows["G"].source_file == "2026_01.csv"


def test_no_files_is_an_error(spark):
    with pytest.raises(FeedError):
        scan_csv_batch(spark, [])


def test_wrong_delimiter_is_an_error(spark, tmp_path):
    path = _write(tmp_path, "2025_02.csv", "DESPACHO CIFRADO;ITEM\r\nA;1\r\n")
    with pytest.raises(FeedError):
        scan_csv_batch(spark, [path])


def test_parquet_layouts_align_by_name(spark, tmp_path):
    # Two made-up layouts: different header spelling and order, one column missing.
    first = spark.createDataFrame([("A", "1", "x")], "`DESPACHO CIFRADO` string, ITEM string, DESTINACION string")
    second = spark.createDataFrame([("2", "B", "note")], "`Item` string, `Despacho Cifrado ` string, Observaciones string")
    first.write.parquet(str(tmp_path / "a"))
    second.write.parquet(str(tmp_path / "b"))
    df = read_feed_tables(spark, [str(tmp_path / "a"), str(tmp_path / "b")])
    rows = {r.despacho_cifrado: r.asDict() for r in df.collect()}
    assert rows["A"] == {"despacho_cifrado": "A", "item": "1", "destinacion": "x", "observaciones": None}
    assert rows["B"] == {"despacho_cifrado": "B", "item": "2", "destinacion": None, "observaciones": "note"}


def _made_up_csv(rng: random.Random, rows: int) -> tuple[str, list[list[str | None]]]:
    """CSV text and its values, full of commas, quotes, backslashes and line breaks."""
    values, lines = [], []
    for i in range(rows):
        text = "".join(rng.choice(["a", "é", "€", ",", '"', "\n", "\r\n", "\\", " ", "long words "]) for _ in range(rng.choice([1, 3, 9, 60])))
        values.append([str(i), text, rng.choice(["x", None])])
        quoted = '"' + text.replace('"', '""') + '"'
        lines.append(f"{i},{quoted},{values[-1][2] or ''}" + rng.choice(["", "", ",,one field too many"] if i % 7 == 0 else [""]))
        if lines[-1].endswith("many"):
            values.pop()
    return "ITEM,MERCADERIA,USO\r\n" + "\r\n".join(lines) + "\r\n", values


def test_one_file_is_read_by_several_tasks_and_loses_nothing(spark, tmp_path):
    text, values = _made_up_csv(random.Random(1), 400)
    long = "\n".join(f"line {i}" for i in range(900))
    path = _write(tmp_path, "2025_01.csv", text + f'last,"{long}",x\r\n')
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    expected = sorted(map(repr, [*values, ["last", long, "x"]]))
    for block in (700, 2999, 1_000_000):
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
        try:
            lines = csv_lines(spark, [path])
            assert lines.select("block").distinct().count() == -(-Path(path).stat().st_size // block)
            found = scan_csv_batch(spark, [path]).select("item", "mercaderia", "uso").collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        assert sorted(repr(list(r)) for r in found) == expected


def test_a_file_with_stray_quotes_is_read_whole(spark, tmp_path):
    stray = _write(tmp_path, "2025_01.csv", 'ITEM,MERCADERIA\r\n1,12" pipe\r\n2,"two\nlines"\r\n3,7" nail\r\n')
    clean = _write(tmp_path, "2025_02.csv", "ITEM,MERCADERIA\r\n\r\n4,x\r\n")
    rows = {r.item: r.mercaderia for r in scan_csv_batch(spark, [stray, clean]).collect()}
    assert rows == {"1": '12" pipe', "2": "two\nlines", "3": '7" nail', "4": "x"}
