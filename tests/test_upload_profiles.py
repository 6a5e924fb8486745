"""The profile job per uploaded file; the files are made up, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabreport.plans.upload_profiles import upload_profile_report

SCHEMA = "file_id long, file_name string, uploaded_at timestamp, size_bytes long, content binary"
SUBSCRIBERS = """ID;Nombre;Edad;Ingreso_Mensual;Fecha_Registro;Categoria;Puntaje
1;Ana;30;100;13/01/2024;B;10
1;Ana;30;100;13/01/2024;B;10
2;Bo;130;0;14/01/2024;A;20
;;;;;;
3;Cy;40;300;15/01/2024;B;
"""


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    tables, out = tmp_path_factory.mktemp("tables"), tmp_path_factory.mktemp("report")
    own = [(1, "a.csv", SUBSCRIBERS.encode()), (2, "only_header.csv", b"Nombre,Edad\n"), (3, "sales.csv", b"order_id,order_date\nA,2024-01-01\n")]
    partners = [(1, "b.csv", b"Nombre,Edad\nDi,50\n")]
    for name, files in (("upload_files", own), ("partner_files", partners)):
        rows = [(i, file, None, len(content), content) for i, file, content in files]
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tables}/{name}.parquet")
    metrics = {tuple(r) for r in upload_profile_report(spark, str(tables), str(out)).collect()}
    table = lambda name, file=1, source="upload_files": spark.read.parquet(f"{out}/{name}").where((F.col("file_id") == file) & (F.col("source") == source))
    return metrics, table, out


def test_each_file_is_its_own_run(report):
    assert report[0] == {
        ("upload_files", 1, 5, 1, 1, 3, True, 2, 4), ("upload_files", 2, 0, 0, 0, 0, False, 0, 0), ("partner_files", 1, 1, 0, 0, 1, False, 0, 0)}


def test_many_uploads_do_not_make_many_folders(report):
    assert not [x for name in ("clean_data", "profile") for x in (report[2] / name).iterdir() if x.is_dir()]


def test_clean_rows_are_placed_by_plan_and_score(report):
    assert [r["Nombre"] for r in report[1]("clean_data").orderBy("pos").collect()] == ["Bo", "Ana", "Cy"]


def test_columns_are_profiled(report):
    rows = {r["column_name"]: r for r in report[1]("profile").collect()}
    assert sorted((r["pos"], c) for c, r in rows.items()) == [
        (1, "ID"), (2, "Nombre"), (3, "Edad"), (4, "Ingreso_Mensual"), (5, "Fecha_Registro"), (6, "Categoria"), (7, "Puntaje")]
    age, plan, day, score = (rows[c] for c in ("Edad", "Categoria", "Fecha_Registro", "Puntaje"))
    assert [age[c] for c in ("count", "min", "p25", "p50", "p75", "max", "iqr")] == [3, 30, 35, 40, 85, 130, 50]
    assert age["mean"] == pytest.approx(200 / 3) and age["std"] == pytest.approx((9100 / 3) ** 0.5) and age["top"] is None
    assert [plan[c] for c in ("count", "unique", "top", "freq", "mean")] == [3, 2, "B", 2, None]
    assert [day[c] for c in ("count", "ts_min", "ts_p50", "ts_max")] == [3, *(dt.datetime(2024, 1, d) for d in (13, 14, 15))]
    assert [score[c] for c in ("count", "p50", "mean")] == [2, 15, 15]
    assert {(r["column_name"], r["count"], r["unique"]) for r in report[1]("profile", 2).collect()} == {("Nombre", 0, 0), ("Edad", 0, None)}


def test_plans_and_rules_are_reported(report):
    stats = [(r["pos"], r["Categoria"], r["row_count"], r["Edad_median"]) for r in report[1]("category_stats").orderBy("pos").collect()]
    assert stats == [(1, "B", 2, 35.0), (2, "A", 1, 130.0), (3, "TOTAL", 3, 165.0)]
    assert report[1]("category_notes", 2).count() == 1 and report[1]("category_notes", 1).count() == 0
    broken = [(r["rule"], r["status"], r["violations"]) for r in report[1]("validations").orderBy("pos").collect()]
    assert broken == [("duplicate_ids", "FAIL", 2), ("age_out_of_range", "FAIL", 1), ("invalid_income", "FAIL", 2), ("incomplete_rows", "FAIL", 2)]
    assert {r["name"]: r["value"] for r in report[1]("parameters").collect()}["delimiter"] == ";"
