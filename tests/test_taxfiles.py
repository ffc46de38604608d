"""Tax file jobs against a straightforward line-by-line parser written in plain Python."""

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.functions.text import glob_to_regex
from quarry.plans import taxfiles as tx
from quarry.sources.delimited import quoted_split
from tests.conftest import data_root
from tests.oracle import assert_same

MARKERS = {"NA", "-", "n/a", ""}


def split_fields(line, sep):
    """Split on ``sep`` outside double quotes, dropping the quote characters."""
    fields, quoted = [""], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        elif ch == sep and not quoted:
            fields.append("")
        else:
            fields[-1] += ch
    return fields


def reference_parse(root):
    rows = duckdb.connect().execute(
        f"SELECT file_name, line_no, line FROM '{root}/tax_lines.parquet' ORDER BY file_name, line_no").fetchall()
    headers = {f: line for f, n, line in rows if n == 1}
    valid, bad = {}, {}
    for f, n, line in rows:
        if n == 1 or f not in headers:
            continue
        sep = "\t" if "\t" in headers[f] else ","
        names = split_fields(headers[f], sep)
        fields = split_fields(line, sep)
        if len(fields) != len(names):
            bad[(f, n)] = (line, "field_count")
            continue
        rec = {}
        for name in ("zipcode", "agi_stub", "N1"):
            v = fields[names.index(name)] if name in names else None
            rec[name] = None if v in MARKERS else v
        ok = all(rec[k] is None or (re.fullmatch(r"[0-9]+", rec[k]) and int(rec[k]) < (2 ** 31 if k == "agi_stub" else 2 ** 63))
                 for k in ("agi_stub", "N1"))
        if not ok:
            bad[(f, n)] = (line, "bad_number")
            continue
        valid[(f, n)] = (rec["zipcode"], None if rec["agi_stub"] is None else int(rec["agi_stub"]),
                         None if rec["N1"] is None else int(rec["N1"]))
    return valid, bad


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_ingest_and_rejections_match_reference_parser(spark, dataset):
    root = data_root(dataset)
    valid, bad = reference_parse(root)
    got = {(r.file_name, r.line_no): (r.zipcode, r.agi_stub, r.n1) for r in tx.tax_returns_ingest(spark, root).collect()}
    assert got == valid
    got_bad = {(r.file_name, r.line_no): (r.line, r.reason) for r in tx.tax_bad_lines(spark, root).collect()}
    assert got_bad == bad


def test_pattern_selection_and_pivot(spark):
    root = data_root("odd")
    valid, _ = reference_parse(root)
    pattern = re.compile(glob_to_regex("tax/2024/returns_p*_0000?.csv"))
    expect = {k: v for k, v in valid.items() if pattern.search(k[0])}
    got = {(r.file_name, r.line_no): (r.zipcode, r.agi_stub, r.n1) for r in tx.tax_files_by_pattern(spark, root).collect()}
    assert got == expect and got
    sums = {}
    for zipcode, stub, n1 in valid.values():
        if stub is None or zipcode is None:
            continue
        entry = sums.setdefault(zipcode, {})
        if n1 is not None:
            entry[stub] = entry.get(stub, 0) + n1
            entry["total"] = entry.get("total", 0) + n1
    pivot = {r.zipcode: r for r in tx.tax_returns_by_zip(spark, root).collect()}
    assert set(pivot) == set(sums)
    for z, entry in sums.items():
        for b in range(1, 7):
            assert pivot[z][f"stub_{b}"] == entry.get(b)
        assert pivot[z].total == entry.get("total")


def test_glob_to_regex():
    rx = re.compile(glob_to_regex("tax/2024/returns_p*_0000?.csv"))
    assert rx.search("tax/2024/returns_p001_00003.csv")
    assert not rx.search("tax/2024/returns_p001_00013.csv")
    assert not rx.search("tax/2024/x/returns_p001_00003.csv")
    assert not rx.search("tax/2024/returns_p/1_00003.csv")


def test_quoted_split(spark):
    cases = [('a,"b,c",d', ","), ("", ","), ('x\t"y"\t', "\t"), ('a,"b,c', ","), ('"",,""",', ","), ('a"b,"c,d"', ",")]
    df = spark.createDataFrame(cases, "line string, sep string")
    got = [r[0] for r in df.select(quoted_split(F.col("line"), F.col("sep"))).collect()]
    assert got == [split_fields(*case) for case in cases]
    assert got[0] == ["a", "b,c", "d"] and got[3] == ["a", "b,c"]


def test_lines_without_header_or_zip_code(spark, scratch_dir):
    # Made-up lines for the test.
    lines = [("a", 1, "zipcode,agi_stub,N1"), ("a", 2, "12345,1,10"), ("a", 3, "NA,1,5"), ("a", 4, "12345,2,"), ("b", 2, "12345,1,10")]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{scratch_dir}/tax_lines.parquet")
    assert [(r.file_name, r.line_no, r.reason) for r in tx.tax_bad_lines(spark, scratch_dir).collect()] == [("b", 2, "field_count")]
    rows = [tuple(r) for r in tx.tax_returns_by_zip(spark, scratch_dir).collect()]
    assert rows == [("12345", 10, None, None, None, None, None, 10)]


def test_landed_file_size_totals(spark):
    root = data_root("odd")
    assert_same(tx.landed_file_size_totals(spark, root), root, tx.LANDED_FILE_SIZE_TOTALS_SQL)
