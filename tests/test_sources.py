"""File scans, listings, URL fetches and lake-table probes."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from epilake import sources as S
from epilake.sinks.lake import replace_table


def _write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding) as fh:
        fh.write(text)


@pytest.fixture
def folder(scratch_dir, request):
    return os.path.join(scratch_dir, request.node.name)


def test_header_scan_strips_bom_and_quotes(spark, folder):
    _write(f"{folder}/a.csv", '\ufeff"Id","County"\n"1","Ñandú"\n"2",\n')
    _write(f"{folder}/b.csv", '"Id","County"\n"3","Birchdale"\n')
    df = S.scan_csv_header(spark, folder)
    assert df.columns == ["Id", "County"]
    assert sorted(tuple(r) for r in df.collect()) == [("1", "Ñandú"), ("2", None), ("3", "Birchdale")]
    assert len(S.scan_csv_header(spark, f"{folder}/*.csv").collect()) == 3


def test_schema_scan_binds_by_position_and_nulls_bad_cells(spark, folder):
    _write(f"{folder}/c.csv", "A,B,C\n2020-02-30,x,1\n2020-03-01,5,y\n")
    df = S.scan_csv_schema(spark, folder, "date date, cases int, deaths int")
    assert sorted((tuple(r) for r in df.collect()), key=repr) == sorted([(None, None, 1), (dt.date(2020, 3, 1), 5, None)], key=repr)


def test_infer_scan_types(spark, folder):
    _write(f"{folder}/p.csv", "small,big,frac,text\n1,3000000000,1.5,a\n,4,2,b\n")
    df = S.scan_csv_infer(spark, folder)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "bigint", "double", "string"]


def test_json_scans(spark, folder):
    _write(f"{folder}/f.json", '{"b": 2, "a": "x"}\n{"a": "y", "extra": 1}\n')
    bound = S.scan_json_schema(spark, folder, "a string, b bigint")
    assert sorted(tuple(r) for r in bound.collect()) == [("x", 2), ("y", None)]
    inferred = S.scan_json_infer(spark, folder)
    assert inferred.columns == ["a", "b", "extra"]


def test_listing_and_matching(spark, folder):
    _write(f"{folder}/feeds/a.csv", "k,v\n1,x\n")
    _write(f"{folder}/feeds/sub/b.csv", "k,v\n2,y\n")
    _write(f"{folder}/feeds/c.txt", "k,v\n3,z\n")
    _write(f"{folder}/feeds/d.CSV", "k,v\n4,w\n")
    listed = S.list_files(spark, [f"{folder}/feeds"], ".csv")
    names = sorted(os.path.basename(r["path"]) for r in listed.collect())
    assert names == ["a.csv", "b.csv"]
    assert all(r["length"] > 0 for r in listed.collect())
    assert S.list_files(spark, [f"{folder}/nothing-here"], ".csv").count() == 0
    both = S.scan_matching(spark, f"{folder}/feeds", ".csv", "csv")
    assert sorted(r["k"] for r in both.collect()) == [1, 2]
    first = S.scan_matching(spark, f"{folder}/feeds", ".csv", "csv", first_only=True)
    assert [r["k"] for r in first.collect()] == [1]
    with pytest.raises(FileNotFoundError):
        S.scan_matching(spark, f"{folder}/feeds", ".parquet", "csv")
    with pytest.raises(ValueError):
        S.scan_matching(spark, f"{folder}/feeds", ".csv", "xml")


def test_url_scan_lands_then_reads(spark, folder):
    _write(f"{folder}/src/e.csv", "FIPS_Code,share\n1000,12.5\n")
    df = S.scan_url_csv(spark, f"file://{folder}/src/e.csv", f"{folder}/landing")
    assert [tuple(r) for r in df.collect()] == [(1000, 12.5)]
    with pytest.raises(Exception):
        S.scan_url_csv(spark, f"file://{folder}/src/missing.csv", f"{folder}/landing")


@pytest.mark.parametrize("range_bytes", [1, 7, 64, 1 << 20])
@pytest.mark.parametrize("end", ["\n", "\r\n", ""])
def test_url_ranges_share_out_all_lines(spark, scratch_dir, range_bytes, end):
    # Made-up rows with lines shorter and longer than a range, and quoted commas.
    rows = [(k, "x" * (k * 5 % 23), "é, ñ") for k in range(12)]
    lines = ["\ufeffid,text,name"] + [f'{a},{b},"{c}"' for a, b, c in rows]
    folder = f"{scratch_dir}/ranges-{range_bytes}-{len(end)}"
    path = f"{folder}/source.csv"
    _write(path, (end or "\n").join(lines) + end)
    df = S.scan_url_csv(spark, f"file://{path}", f"{folder}/landing", range_bytes)
    assert df.columns == ["id", "text", "name"]
    assert sorted(tuple(r) for r in df.collect()) == [(a, b or None, c) for a, b, c in rows]


def test_url_without_ranges_is_one_task(spark, folder, monkeypatch):
    from epilake.sources import remote

    monkeypatch.setattr(remote, "range_size", lambda url: None)
    _write(f"{folder}/src/stream.csv", "a,b\n" + "".join(f"{k},{k}\n" for k in range(25_000)))
    lines = remote.fetch_lines(spark, f"file://{folder}/src/stream.csv", 10)
    assert lines.rdd.getNumPartitions() == 1 and lines.count() == 25_001


def test_url_that_ends_early_is_an_error(folder):
    from epilake.sources import remote

    _write(f"{folder}/src/cut.csv", "a\n1\n2\n")
    assert list(remote.lines_from(f"file://{folder}/src/cut.csv", 2, None, 6)) == [b"1", b"2"]
    with pytest.raises(OSError, match="ended after 6 of 9 bytes"):
        list(remote.lines_from(f"file://{folder}/src/cut.csv", 2, None, 9))


def test_table_exists(spark, folder):
    rows = spark.createDataFrame([("Aldora", "AL")], "state_full string, code string")
    replace_table(rows, f"{folder}/plain")
    replace_table(rows, f"{folder}/parts", partition_by=["code"])
    os.makedirs(f"{folder}/empty")
    assert S.table_exists(spark, f"{folder}/plain")
    assert S.table_exists(spark, f"{folder}/parts")
    assert not S.table_exists(spark, f"{folder}/missing")
    assert not S.table_exists(spark, f"{folder}/empty")
    _write(f"{folder}/csvs/x.csv", "a\n1\n")
    with pytest.raises(Exception):
        S.table_exists(spark, f"{folder}/csvs")


def test_listing_prefix_with_glob_characters(spark, folder):
    _write(f"{folder}/odd[1]{{x}}/a.csv", "k\n1\n")
    _write(f"{folder}/odd1x/b.csv", "k\n2\n")
    listed = S.list_files(spark, [f"{folder}/odd[1]"], ".csv")
    assert [os.path.basename(r["path"]) for r in listed.collect()] == ["a.csv"]


def test_quoted_line_breaks_need_multiline(spark, folder):
    # Made-up poll notes with a line break inside a quoted field.
    _write(f"{folder}/n.csv", 'id,notes\n1,"first line\nsecond line"\n2,plain\n')
    assert S.scan_csv_header(spark, folder).count() == 3
    rows = S.scan_csv_header(spark, folder, multiline=True).orderBy("id").collect()
    assert [r["notes"] for r in rows] == ["first line\nsecond line", "plain"]


def test_quoted_text_comes_back_unchanged(spark, scratch_dir):
    import os

    folder = os.path.join(scratch_dir, "quoted")
    os.makedirs(folder)
    # A made-up poll note with doubled quotes, a comma and outer spaces.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as file:
        file.write('note,day,flag,n\n"He said ""hi"", then left",2020-01-01,true,1\n" spaced ",2020-01-02,false,2\n')
    notes = ['He said "hi", then left', " spaced "]
    frames = [S.scan_csv_header(spark, folder), S.scan_csv_schema(spark, folder, "note string, day string, flag string, n int"), S.scan_csv_infer(spark, folder), S.scan_matching(spark, f"{folder}/", ".csv", "csv")]
    for frame in frames:
        assert [row[0] for row in frame.orderBy("n").collect()] == notes
    assert dict(frames[2].dtypes) == {"note": "string", "day": "string", "flag": "string", "n": "int"}


def test_a_prefix_that_ends_with_a_slash_is_a_folder(spark, scratch_dir):
    import os

    for name in ("pop", "population"):
        os.makedirs(os.path.join(scratch_dir, "slash", name))
        with open(os.path.join(scratch_dir, "slash", name, "a.csv"), "w", encoding="utf-8") as file:
            file.write("n\n1\n")
    found = [row["path"] for row in S.list_files(spark, f"{scratch_dir}/slash/pop/", ".csv").collect()]
    assert len(found) == 1 and found[0].endswith("/pop/a.csv")
