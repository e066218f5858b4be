"""Export sources on files built here: CSV folders with drifting dialects
and headers, and .xlsx workbooks, including broken ones."""

import os

from waybill.plans.quality import DELIVERY_HEADER_ALIASES
from waybill.sources.exports import scan_csv_exports
from waybill.sources.workbooks import read_workbook_files, scan_workbooks, workbook_inventory
from workbook_files import workbook_bytes


def write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_csv_exports_with_drifting_headers(spark, tmp_path):
    # Made-up export files: semicolons in UTF-8 with a byte-order mark,
    # commas in Latin-1 with reordered columns, a lock file, and a file
    # without the waybill column.
    d = tmp_path / "exports"
    d.mkdir()
    write(d / "entrega_2024-05-01.csv",
          "﻿Remessa;Base de entrega;Entregue no prazo？\n7001;F ABC-GO;Y\n7002;ABC-SP;N\n")
    write(d / "entrega_2024-05-02.csv",
          "Base de entrega,Cidade Destino,Remessa\nSÃO-SP,São Paulo,7003\n", encoding="latin-1")
    write(d / "~$entrega_2024-05-03.csv", "lock")
    write(d / "resumo.csv", "Base;Total\nX;1\n")
    rows, report = scan_csv_exports(spark, str(d), DELIVERY_HEADER_ALIASES, ["shipment_id"])
    got = sorted((r["shipment_id"], r["base"], r["city"], r["source_file"]) for r in rows.collect())
    assert got == [("7001", "F ABC-GO", None, "entrega_2024-05-01.csv"),
                   ("7002", "ABC-SP", None, "entrega_2024-05-01.csv"),
                   ("7003", "SÃO-SP", "São Paulo", "entrega_2024-05-02.csv")]
    status = {os.path.basename(r["path"]): (r["sep"], r["status"]) for r in report.collect()}
    assert status == {"entrega_2024-05-01.csv": (";", "ok"), "entrega_2024-05-02.csv": (",", "ok"),
                      "resumo.csv": (";", "missing_column")}


def test_accented_letters_read_right_wherever_they_stand(spark, tmp_path):
    # Made-up exports: a UTF-8 letter across byte 65,536, and a Latin-1 file
    # whose only accented letter comes after 100,000 plain rows.
    d = tmp_path / "exports"
    d.mkdir()
    start = "Remessa;Cidade\n1;"
    write(d / "a.csv", start + "x" * (65535 - len(start)) + "ã\n2;São Paulo\n")
    write(d / "b.csv", "Remessa;Cidade\n" + "3;Jau\n" * 100_000 + "4;Goiânia\n", encoding="latin-1")
    rows, _ = scan_csv_exports(spark, str(d), DELIVERY_HEADER_ALIASES, ["shipment_id"])
    city = {r["shipment_id"]: r["city"] for r in rows.select("shipment_id", "city").distinct().collect()}
    assert city["1"].endswith("xã") and "".join(city["1"][:-1]).strip("x") == ""
    assert (city["2"], city["3"], city["4"]) == ("São Paulo", "Jau", "Goiânia")


def test_workbooks_inventory_and_rows(spark, tmp_path):
    d = tmp_path / "books"
    d.mkdir()
    (d / "a.xlsx").write_bytes(workbook_bytes([
        ("Entregas", [["Remessa", "Base"], ["1", "X"], ["2", None], [None, "Y"]]),
        ("Resumo", [["n"], [3]])]))
    (d / "b.xlsx").write_bytes(workbook_bytes([("Planilha1", [["Remessa"], ["9"]])]))
    (d / "c.xlsx").write_bytes(b"not a zip file")  # deliberately corrupt for the test
    files = read_workbook_files(spark, str(d))
    inv = {r["file"]: r for r in workbook_inventory(files, "Entregas").collect()}
    assert inv["a.xlsx"]["status"] == "OK" and inv["a.xlsx"]["sheets"] == ["Entregas", "Resumo"]
    assert inv["b.xlsx"]["status"] == "FAIL" and inv["c.xlsx"]["status"] == "ERROR"
    ok = read_workbook_files(spark, str(d)).where("path not like '%c.xlsx'")
    rows = sorted(((r["sheet"], r["cells"].get("Remessa"), r["cells"].get("Base"))
                   for r in scan_workbooks(ok).collect()), key=str)
    assert rows == sorted([("Entregas", "1", "X"), ("Entregas", "2", None),
                           ("Entregas", None, "Y"), ("Planilha1", "9", None)], key=str)
    every = scan_workbooks(ok, sheets="*").count()
    assert every == 5
    # Rows leave the worker in small batches without loss or change.
    def full(df):
        return sorted(((r["path"], r["sheet"], r["row_number"], sorted(r["cells"].items(), key=str))
                       for r in df.collect()), key=str)
    assert full(scan_workbooks(ok, sheets="*", rows_per_batch=2)) == full(scan_workbooks(ok, sheets="*"))


def test_newest_export_by_priority_time_and_month(spark, tmp_path):
    from waybill.sources.exports import list_exports, newest_export
    d = tmp_path / "listing"
    d.mkdir()
    for i, name in enumerate(["custo_04_2024.xlsx", "custo_05_2024.xlsx", "Custo_05_2024_final.xlsx",
                              "resumo_2024-05.csv", "~$custo_05_2024.xlsx"]):
        write(d / name, "x")
        os.utime(d / name, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    files = list_exports(spark, str(d))

    def pick(**kw):
        return [r["name"] for r in newest_export(files, **kw).collect()]

    assert pick() == ["resumo_2024-05.csv"]
    assert pick(month="2024-05") == ["resumo_2024-05.csv"]
    assert pick(month="2024-05", priority_terms=["final", "custo"]) == ["Custo_05_2024_final.xlsx"]
    assert pick(month="2024-04", priority_terms=["final", "custo"]) == ["custo_04_2024.xlsx"]
    assert pick(month="2023-12") == []
