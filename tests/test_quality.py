"""Data-quality jobs: reference SQL where the result is fixed, and
hand-built inputs for header resolution, drift and reconciliation."""

import pytest

from table_compare import assert_same, duck
from waybill.plans import quality as qa


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


def test_name_variants(spark, sf01, con):
    assert_same(qa.run_name_variants(spark, sf01), con, qa.NAME_VARIANTS_SQL,
                ["base_key", "spellings", "examples"])


def test_key_conflicts(spark, sf01, con):
    assert_same(qa.run_key_conflicts(spark, sf01), con, qa.KEY_CONFLICTS_SQL,
                ["base_key", "state", "rows", "names", "codes", "states"])


def test_column_domain_pick_chooses_state(spark, sf01):
    rows = {r["column"]: r for r in qa.run_column_domain_pick(spark, sf01).collect()}
    assert rows["state"]["chosen"] and rows["state"]["fit"] > 0.9
    assert not rows["regional"]["chosen"] and not rows["branch"]["chosen"]


def test_column_domain_pick_first_wins_ties(spark):
    df = spark.createDataFrame([("SP", "SP"), ("RJ", None)], "a string, b string")
    rows = {r["column"]: r["chosen"] for r in qa.column_domain_pick(df, ["a", "b"], qa.STATES).collect()}
    assert rows == {"a": True, "b": False}


def test_schema_drift_flags_empty_columns(spark):
    df = spark.createDataFrame(
        [("f1.csv", "x", None), ("f1.csv", "y", None), ("f2.csv", "z", 3)],
        "source_file string, shipment_id string, file_row int")
    out = {r["file"]: r for r in
           qa.schema_drift(qa.populated_columns(df, "source_file"),
                           ["source_file", "shipment_id", "file_row", "base"]).collect()}
    assert out["f1.csv"]["missing"] == ["base", "file_row"]
    assert out["f2.csv"]["missing"] == ["base"] and out["f2.csv"]["extra"] == []


def test_run_schema_drift_covers_every_export(spark, sf01, con):
    got = qa.run_schema_drift(spark, sf01).count()
    assert got == con.execute("SELECT count(DISTINCT source_file) FROM deliveries").fetchone()[0]


def test_resolve_headers_bilingual_repeated_and_missing(spark):
    # Made-up export rows with drifting headers for the test.
    df = spark.createDataFrame(
        [("123", "f abc - go", "Y ", "x", "dup")],
        ["﻿Remessa", "Base de  entrega", "Entregue no prazo？", "Coluna extra",
         "Remessa"])
    out, report = qa.resolve_headers(df, qa.DELIVERY_HEADER_ALIASES, ["shipment_id", "base"],
                                     duplicates="suffix")
    row = out.collect()[0]
    assert row["shipment_id"] == "123" and row["base"] == "f abc - go"
    assert row["on_time_flag"] == "Y " and row["city"] is None
    assert row["shipment_id__2"] == "dup"
    how = {r["column"]: r["matched_by"] for r in report.collect()}
    assert how["shipment_id"] == "alias" and how["city"] == "default"


def test_resolve_headers_requires_columns(spark):
    df = spark.createDataFrame([("a",)], ["Outra"])
    with pytest.raises(ValueError):
        qa.resolve_headers(df, qa.DELIVERY_HEADER_ALIASES, ["shipment_id"])


def test_load_reconciliation(spark):
    folders = spark.createDataFrame([("Entregas", "col_entregas"), ("Custos", "col_custos")],
                                    "folder string, table_name string")
    tables = spark.createDataFrame(
        [("col_entregas", 10, ["a", "b"]), ("col_extra", 0, ["a"])],
        "table_name string, rows long, columns array<string>")
    expected = spark.createDataFrame([("col_entregas", ["a", "c"])],
                                     "table_name string, columns array<string>")
    issues = sorted((r["issue"], r["table_name"]) for r in
                    qa.load_reconciliation(folders, tables, expected).collect())
    assert issues == [("column_mismatch", "col_entregas"), ("empty_table", "col_extra"),
                      ("missing_table", "col_custos"), ("table_without_folder", "col_extra")]
    assert qa.slug("Devolução 2024") == "devolucao_2024"


def test_reconcile_loads_lists_every_issue_kind(spark, tmp_path):
    root = tmp_path / "exports"
    (root / "Entregas Realizadas").mkdir(parents=True)
    (root / "Entregas Realizadas" / "a.csv").write_text("Remessa;Base;Observação\n1;X;ok\n",
                                                         encoding="utf-8")
    (root / "Entregas Realizadas" / "b.csv").write_text("Remessa;Base;Turno\n2;Y;1\n", encoding="utf-8")
    (root / "Devolução").mkdir()
    (root / "Devolução" / "d.csv").write_text("Remessa,Estado\n3,ok\n", encoding="latin-1")
    (root / "Custos").mkdir()
    (root / "Custos" / "c.csv").write_text("Remessa;Valor\n4;1,50\n", encoding="utf-8")
    loaded = {}
    for name, rows, schema in [("col_entregas_realizadas", [("1", "X")], "remessa string, base string"),
                               ("col_custos", [], "remessa string, valor string"),
                               ("col_antigo", [("9",)], "remessa string")]:
        path = str(tmp_path / f"{name}.parquet")
        spark.createDataFrame(rows, schema).write.parquet(path)
        loaded[name] = path
    out = qa.reconcile_loads(spark, str(root), loaded).collect()
    issues = sorted((r.issue, r.folder, r.table_name, r.detail) for r in out)
    assert issues == [
        ("column_mismatch", "Entregas Realizadas", "col_entregas_realizadas",
         "missing=observacao;extra="),
        ("column_mismatch", "Entregas Realizadas", "col_entregas_realizadas",
         "missing=turno;extra="),
        ("empty_table", "Custos", "col_custos", None),
        ("missing_table", "Devolução", "col_devolucao", None),
        ("table_without_folder", None, "col_antigo", None),
    ]
    assert {r.issues for r in out} == {5}
