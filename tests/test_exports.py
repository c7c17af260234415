import datetime

from freqmoments.plans import exports


def test_lines_are_typed_or_kept_with_a_reason(spark):
    # Made-up export lines, some of them deliberately broken.
    lines = {
        'AB1,NY,2026-02-28,14': ("AB1", "NY", datetime.date(2026, 2, 28), 14, None),
        '"A,B", NY,2026-02-28,14,more,"x,y"': ("A,B", " NY", datetime.date(2026, 2, 28), 14, None),
        '"",,2026-02-28,014': (None, None, datetime.date(2026, 2, 28), 14, None),
        'AB1,NY,2026-02-28': (None, None, None, None, "fields"),
        '"A,B,C,D"': (None, None, None, None, "fields"),
        'AB1,NY,2026-02-30,x': (None, None, None, None, "issue_date"),
        'AB1,NY,2026-2-28,1': (None, None, None, None, "issue_date"),
        'AB1,NY,,1': (None, None, None, None, "issue_date"),
        'AB1,NY,2026-02-28,1234567890': (None, None, None, None, "violation_code"),
        'AB1,NY,2026-02-28,': (None, None, None, None, "violation_code"),
    }
    rows = [(i, "f", line) for i, line in enumerate([*lines, "", exports.HEADER, None])]
    found = exports.parse_lines(spark.createDataFrame(rows, "line_no long, file_name string, line string")).collect()
    got = {r.line: (r.plate, r.state, r.issue_date, r.violation_code, r.reason) for r in found}
    assert got.keys() == lines.keys()
    for line, want in lines.items():
        assert got[line][4] == want[4]
        assert want[4] or got[line] == want
