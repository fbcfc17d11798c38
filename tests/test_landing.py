"""Staging landed CSV lines, checked against a brute-force parser built on the csv module."""

from __future__ import annotations

import csv
import re
from datetime import datetime

import pytest

from conftest import raw_frame
from salestar.plans import loads, star
from salestar.sources.tables import RAW_COLUMNS, TableStore, new_run_folder

HEADER = ",".join(RAW_COLUMNS)
CUSTOMER = '"[{""CustomerID"": 7, ""CustomerName"": ""O\'Brien, Ann""}]"'


def line(sale_id="1", qty="2", when="2024-08-01 10:00:00", customer=CUSTOMER, product='"[]"', tail=""):
    cells = [sale_id, qty, when, "3", "7", "10", "", "1", "", customer, "", product, "", "", "", ""]
    return ",".join(cells) + tail


# Made-up landed files: good lines and every kind of fault a delivery can carry.
FILE_A = [
    HEADER,
    line(),
    line(sale_id="2", qty="-4"),
    line(sale_id="3", qty="two"),
    line(sale_id="4", qty="3.5"),
    line(sale_id="5", qty=" 4 "),
    line(sale_id="6", when="31/02/2024"),
    line(sale_id="7", when="2024-02-31 10:00:00"),
    line(sale_id="8", when=""),
    line(sale_id="9", tail=",extra"),
    "10,1,2024-08-01 10:00:00,3,7",
    line(sale_id="11", product='"[{""ProductID"": 10"'),
    '12,1,2024-08-01 10:00:00,3,7,10,,1,,"[{""CustomerID"": 7',
    line(sale_id="", product='"[1, 2"'),
    "",
]
FILE_B = [HEADER, line(sale_id="20"), line(sale_id="21", when="yesterday")]


def landing_frame(spark, files):
    rows = [(name, i + 1, text) for name, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def brute_force(files):
    """(file, line_no, accepted, sale_id, quantity, sale_date) per data line."""
    out = []
    for name, lines in files.items():
        for no, text in enumerate(lines, start=1):
            if no == 1 or text == "":
                continue
            ok, cells = True, None
            if text.count('"') % 2:
                ok = False
            else:
                try:
                    cells = next(csv.reader([text], strict=True))
                except csv.Error:
                    ok = False
            if ok and len(cells) != 16:
                ok = False
            if ok:
                for c in (0, 1, 3, 4, 5, 6, 7, 8):
                    if cells[c] != "" and not re.fullmatch(r"-?[0-9]+", cells[c]):
                        ok = False
                if cells[2] != "":
                    try:
                        if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", cells[2]):
                            raise ValueError
                        datetime.strptime(cells[2], "%Y-%m-%d %H:%M:%S")
                    except ValueError:
                        ok = False
            if ok:
                def num(v):
                    return int(v) if v != "" else None
                when = datetime.strptime(cells[2], "%Y-%m-%d %H:%M:%S") if cells[2] else None
                out.append((name, no, True, num(cells[0]), num(cells[1]), when))
            else:
                out.append((name, no, False, None, None, None))
    return out


def test_landed_files_reach_a_stored_star_once_even_after_a_stop(spark, monkeypatch):
    kettle = '"[{""ProductID"": 10, ""UnitCost"": 6, ""UnitPrice"": 10}]"'
    store = TableStore(spark, new_run_folder(spark, "landed"))
    star.build_star(raw_frame(spark, []), store)
    files = {"landing/a.csv": [HEADER, line(sale_id="1", product=kettle), line(sale_id="2", product=kettle)]}

    def sold():
        rollup = [tuple(r) for r in store.read(star.PROFIT_COST).select("product_id", "total_quantity").collect()]
        return sorted(r.sale_id for r in store.read(star.FACT).collect()), rollup

    with monkeypatch.context() as patch:
        patch.setattr(loads, "refresh_star", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            loads.load_landed_files(landing_frame(spark, files), store)
    assert sold() == ([], [])
    for _ in range(2):
        loads.load_landed_files(landing_frame(spark, files), store)
        assert sold() == ([1, 2], [(10, 4)])
    files["landing/b.csv"] = [HEADER, line(sale_id="3", product=kettle)]
    loads.load_landed_files(landing_frame(spark, files), store)
    assert sold() == ([1, 2, 3], [(10, 6)])


def write_files(folder, files: dict) -> None:
    for name, lines in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(text + "\n" for text in lines), encoding="utf-8", newline="")
