"""Licences of a small tree of files made up for the test."""

from meterline.llm.license_scan import scan_licenses

SCHEMA = "path string, text string, licence string"


def test_tree(spark):
    rows = [
        ("LICENSE", "Released under the MIT License.", "x"),
        ("a/LICENSE.txt", "Licensed under the Apache License, Version 2.0.\n", "x"),
        ("a/b/c/one.py", "print()\n", "x"), ("a/b/c/two.py", "x\n# Licensed under CC BY-NC 4.0.\ny", "x"),
        ("b/three.py", None, "x"), ("four.py", "", "x"), (None, "no path", "x"), ("ab/five.py", "text " * 50_000, "x"),
        ("b/COPYING", "nothing known here", "x"), ("a/b/c/one.py", "print()\n", "x"),
        ("c/six.py", "This work is licensed under the GNU General Public License, version 3.", "x"),
    ]
    got = scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r.path: (r.licence, r.basis) for r in got} == {
        "LICENSE": ("MIT", "licence file"), "a/LICENSE.txt": ("Apache-2.0", "licence file"),
        "a/b/c/one.py": ("Apache-2.0", "inherited"), "a/b/c/two.py": ("CC-BY-NC-4.0", "notice"),
        "b/three.py": ("MIT", "inherited"), "four.py": ("MIT", "inherited"), None: (None, None),
        "ab/five.py": ("MIT", "inherited"), "b/COPYING": ("MIT", "inherited"), "c/six.py": ("GPL-3.0", "notice"),
    }


def test_licence_file_with_other_text(spark):
    other = "This folder holds the source of the program and the data that it needs for the tests of version 2 and 3.\n" * 20
    rows = [("a/LICENSE", f"{other}Licensed under the Apache License, Version 2.0.\n{other}", "x"), ("a/one.py", "x", "x")]
    got = {r.path: r.licence for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"a/LICENSE": "Apache-2.0", "a/one.py": "Apache-2.0"}


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
