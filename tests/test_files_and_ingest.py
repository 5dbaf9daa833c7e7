"""File sources, landing-file validation and ingest, and JSON documents."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.operators.documents import TECHNOLOGY_FIELDS, document_records, map_documents, measure_documents
from eventide.operators.landing import accepted_rows, audit_rows, header_verdicts, long_values, data_rows
from eventide.plans import landing
from eventide.plans.landing import LOAD_COLUMNS, landing_folders, run_landing_ingest
from eventide.sources.files import file_manifest, read_lines, read_whole_files

# Landing files made up for the test: header variants, quoting, BOM and CRLF.
LANDING = {
    "ok.csv": b"id;name\n1;Ann\n",
    "reordered.csv": b"name;id\nBob;2\n",
    "extra.csv": b"id;name;z\n3;Cy;q\n",
    "header_only.csv": b"id;name\n",
    "quoted.csv": b'\xef\xbb\xbf"id";"name"\r\n4;"Dee; Jr"\r\n',
    "missing.csv": b"id\n5\n",
    "case.csv": b"ID;name\n6;Fay\n",
    "empty.csv": b"",
    "ragged.csv": b"id;name;email\n7\n\n8;Gus;g@x\n",
}
VERDICTS = {"ok.csv": [], "reordered.csv": [], "extra.csv": [], "header_only.csv": [], "quoted.csv": [],
            "missing.csv": ["name"], "case.csv": ["id"], "empty.csv": ["id", "name"], "ragged.csv": []}


def _write(files, folder):
    os.makedirs(folder, exist_ok=True)
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    return folder


def _rows(spark):
    return spark.createDataFrame([(n, bytearray(c)) for n, c in LANDING.items()], "path string, content binary")


def test_header_verdicts(spark):
    got = {r.path: (r.missing, r.ok) for r in header_verdicts(_rows(spark)).collect()}
    assert got == {p: (m, not m) for p, m in VERDICTS.items()}


def test_accepted_rows_bind_by_name(spark):
    got = {(r.path, r.row_number): (r.id, r.name, r.email)
           for r in accepted_rows(_rows(spark), LOAD_COLUMNS).collect()}
    assert got[("reordered.csv", 1)] == ("2", "Bob", None)
    assert got[("quoted.csv", 1)] == ("4", "Dee; Jr", None)
    assert got[("ragged.csv", 1)] == ("7", None, None)
    assert got[("ragged.csv", 2)] == ("8", "Gus", "g@x")
    assert not any(p in ("missing.csv", "case.csv", "empty.csv", "header_only.csv") for p, _ in got)


def test_audit_and_long_values(spark):
    audit = {r.path: (r.status, r.n_rows) for r in audit_rows(_rows(spark)).collect()}
    assert audit["header_only.csv"] == ("processed", 0)
    assert audit["ragged.csv"] == ("processed", 2)
    assert audit["empty.csv"] == ("rejected", None)
    longv = {(r.path, r.row_number, r.column): r.value for r in long_values(data_rows(_rows(spark))).collect()}
    assert longv[("case.csv", 1, "ID")] == "6"
    assert longv[("ragged.csv", 1, "name")] is None


def test_landing_job_is_idempotent(spark):
    base = tempfile.mkdtemp(prefix="landing-test-")
    src = _write(LANDING, os.path.join(base, "in"))
    f = landing_folders(base)
    out = run_landing_ingest(spark, src, f["success"], f["audit"], f["processed"], f["rejected"])
    audit = {os.path.basename(r.path): r.status for r in out.audit.collect()}
    assert audit["empty.csv"] == "rejected" and audit["ok.csv"] == "processed" and len(audit) == len(LANDING)
    assert sorted(os.listdir(f["rejected"])) == ["case.csv", "empty.csv", "missing.csv"]
    n_success, n_audit = spark.read.parquet(f["success"]).count(), spark.read.parquet(f["audit"]).count()
    # Put the same files back and run again: nothing is added anywhere.
    _write(LANDING, src)
    run_landing_ingest(spark, src, f["success"], f["audit"], f["processed"], f["rejected"])
    assert spark.read.parquet(f["success"]).count() == n_success
    assert spark.read.parquet(f["audit"]).count() == n_audit


@pytest.mark.parametrize("step", ["append_audit", "move_files", "write"])
def test_landing_job_that_stopped_is_finished_by_a_rerun(spark, tmp_path, monkeypatch, step):
    """No file moves before its rows and audit are stored, and nothing is stored twice."""
    src, f = _write(LANDING, str(tmp_path / "in")), landing_folders(str(tmp_path))
    folders = [f[name] for name in ("success", "audit", "processed", "rejected")]
    with monkeypatch.context() as patch:
        if step == "write":  # stops when the first load is noted but its rows are not written
            patch.setattr(landing.uuid, "uuid4", lambda: type("Id", (), {"hex": "first"}))
            patch.setattr(landing, "accepted_rows", lambda files, *_: files.select("path", F.expr("raise_error('stopped')").cast("string").alias("id")))
        else:
            patch.setattr(landing, step, lambda *_: 1 / 0)
        with pytest.raises(Exception):
            run_landing_ingest(spark, src, *folders)
    assert sorted(os.listdir(src)) == sorted(LANDING)
    _write({"later.csv": b"id;name\n9;Hal\n"}, src)
    out = run_landing_ingest(spark, src, *folders)
    assert out.moved == len(LANDING) + 1 and not os.listdir(src)
    loaded = landing.stored_rows(spark, f["success"])
    assert sorted(r.id for r in loaded.collect()) == ["1", "2", "3", "4", "7", "8", "9"]
    assert landing.stored_rows(spark, f["audit"]).count() == len(LANDING) + 1


def test_rerun_does_not_read_the_table(spark, tmp_path):
    table = tmp_path / "success"
    landing.append_accepted(_rows(spark), str(table))
    files = [*table.glob("load=*/part-*")]
    for file in files:  # whoever opens one of these fails
        file.write_bytes(b"not parquet")
    landing.append_accepted(_rows(spark), str(table))
    assert files and [*table.glob("load=*/part-*")] == files


def test_whole_files_lines_and_manifest(spark):
    folder = _write({"a.txt": b"x\r\ny\rz\n", "b.txt": b"", "c.txt": b"\xef\xbb\xbfone", "d.txt": b"\n\n"},
                    tempfile.mkdtemp(prefix="files-test-"))
    whole = {os.path.basename(r.path): r.value for r in read_whole_files(spark, folder).collect()}
    assert whole == {"a.txt": "x\r\ny\rz\n", "b.txt": "", "c.txt": "﻿one", "d.txt": "\n\n"}
    lines = sorted((os.path.basename(r.path), r.line_number, r.value) for r in read_lines(spark, folder).collect())
    assert lines == [("a.txt", 1, "x"), ("a.txt", 2, "y"), ("a.txt", 3, "z"), ("c.txt", 1, "﻿one"),
                     ("d.txt", 1, ""), ("d.txt", 2, "")]
    manifest = {os.path.basename(r.path): r.length for r in file_manifest(spark, folder).collect()}
    assert manifest == {"a.txt": 7, "b.txt": 0, "c.txt": 6, "d.txt": 2}


def test_document_records(spark):
    # Made-up JSON documents for the test, some deliberately malformed.
    platform = next(name for name, column in TECHNOLOGY_FIELDS.items() if column == "big_data")
    docs = [
        ("arr", '[{"id": 1, "first_name": "A", "Technologies Known": {"' + platform + '": "Hive", "Framework": "Spark"}},'
                ' {"id": "2", "email": "e", "nickname": "n"}, 5]'),
        ("one", '﻿{"id": 3, "Technologies Known": null}'),
        ("bad", '[{"id": 4'),
        ("empty", ""),
    ]
    df = spark.createDataFrame(docs, "path string, value string")
    got = sorted(((r.path, r.id, r.first_name, r.email, r.big_data, r.framework, r.distribution)
                  for r in document_records(df).collect()), key=repr)
    want = [("arr", None, None, "e", None, None, None), ("arr", 1, "A", None, "Hive", "Spark", None),
            ("one", 3, None, None, None, None, None)]
    assert got == sorted(want, key=repr)


def test_map_documents_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([("a", "x\ny"), ("b", ""), ("c", "é")], "path string, value string")
    schema = "path string, n_chars long, n_lines long"
    one = sorted(map_documents(df.coalesce(1), measure_documents, schema).collect())
    many = sorted(map_documents(df.repartition(3), measure_documents, schema).collect())
    assert one == many
    assert [(r.path, r.n_chars, r.n_lines) for r in one] == [("a", 3, 2), ("b", 0, 0), ("c", 1, 1)]
    assert F is not None
