from decimal import Decimal

from freqmoments.plans import commands
from freqmoments.sources.csv import csv_key_scan

# A made-up export with a header, a blank line, quoted commas, empty and
# quoted-empty first fields, and a last line holding one field.
EDGE_CSV = 'plate,state\nAB1,NY\nAB1,NJ\nab1,NY\n AB1,NY\n"X,Y",NY\n,NY\n"",NY\n\n007,NY\n7\n'
EDGE_KEYS = ["plate", "AB1", "AB1", "ab1", " AB1", "X,Y", None, None, "007", "7"]


def write(tmp_path, text, name="export.csv"):
    path = tmp_path / name
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_edge_export_keys(spark, tmp_path):
    keys = [r["key"] for r in csv_key_scan(spark, write(tmp_path, EDGE_CSV)).collect()]
    assert sorted(keys, key=repr) == sorted(EDGE_KEYS, key=repr)


def test_lines_of_spaces_are_keys(spark, tmp_path):
    path = write(tmp_path, "  \n\t\n\n  ,NY\n \t \r\n\r\nAB1\n")
    keys = [r["key"] for r in csv_key_scan(spark, path).collect()]
    assert sorted(keys) == sorted(["  ", "\t", "  ", " \t ", "AB1"])
    assert commands.exact_f2_command(spark, path).first()["f2"] == Decimal(7)


def test_edge_export_commands(spark, tmp_path):
    path = write(tmp_path, EDGE_CSV)
    assert commands.exact_f0_command(spark, path).first()["f0"] == 8
    assert commands.exact_f2_command(spark, path).first()["f2"] == Decimal(14)
    assert commands.bjkst_command(spark, path, 1024, 5).first()["f0_estimate"] == 8.0


def test_empty_export(spark, tmp_path):
    path = write(tmp_path, "\n\n")
    assert commands.exact_f0_command(spark, path).first()["f0"] == 0
    assert commands.exact_f2_command(spark, path).first()["f2"] == Decimal(0)
    assert commands.tidemark_command(spark, path).first()["f0_estimate"] == 0.0


def test_doubling_the_file_quadruples_f2(spark, tmp_path):
    once = commands.exact_f2_command(spark, write(tmp_path, EDGE_CSV, "a.csv")).first()["f2"]
    twice = commands.exact_f2_command(spark, write(tmp_path, EDGE_CSV * 2, "b.csv")).first()["f2"]
    assert twice == 4 * once


def test_request_parsing():
    assert commands.parse_request("BJKST 1024 5") == ("BJKST", [1024, 5])
    assert commands.parse_request("exactF0") == ("exactF0", [])
    for bad in ["BJKST 0 5", "median", "bjkst 10 5", "ToW 10", "tidemark x", "exactF2 3", ""]:
        assert commands.parse_request(bad) is None


def test_command_batch(spark, tmp_path):
    path = write(tmp_path, EDGE_CSV)
    rows = {r["request_no"]: r for r in commands.run_commands(spark, path, ["exactF0", "exactF2", "BJKST 0 5", "median"]).collect()}
    assert (rows[1]["status"], rows[1]["result"]) == ("ok", 8.0)
    assert (rows[2]["status"], rows[2]["result"]) == ("ok", 14.0)
    assert rows[3]["status"] == rows[4]["status"] == "invalid"
    assert rows[3]["result"] is None


def test_folder_is_one_input(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a.csv").write_text("AB1,NY\nAB1,NJ\n", encoding="utf-8")
    (folder / "b.csv").write_text("\nab1,NY\nAB1\n", encoding="utf-8")
    r = commands.folder_moments(spark, str(folder)).first()
    assert (r["files"], r["n"], r["f0"], r["f2"]) == (2, 4, 2, Decimal(10))
    assert r["bjkst_f0"] == 2.0
