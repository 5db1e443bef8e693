"""Reading landed review files and dictionary files line by line."""

from __future__ import annotations

import os

from aspectra.sources.dictionaries import read_dictionary_files
from aspectra.sources.lines import read_landed_files


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_line_ends_empty_files_and_blank_lines(spark, scratch):
    root = os.path.join(scratch, "landing")
    day = os.path.join(root, "reviews", "dt=2016-02-11")
    _write(os.path.join(day, "part-a.txt"), "1,9,t,好\r\n2,3,t,差\r\n".encode())
    _write(os.path.join(day, "part-b.txt"), "3,9,t,好\n\n4,9,t,末行".encode())
    _write(os.path.join(day, "part-c.txt"), b"")
    _write(os.path.join(day, "notes.md"), b"not a review file\n")
    rows = sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.value)
                  for r in read_landed_files(spark, root, glob="*.txt").collect())
    assert rows == [
        ("part-a.txt", 1, "1,9,t,好"), ("part-a.txt", 2, "2,3,t,差"),
        ("part-b.txt", 1, "3,9,t,好"), ("part-b.txt", 2, ""), ("part-b.txt", 3, "4,9,t,末行"),
    ]
    names = {r.file_name for r in read_landed_files(spark, root, glob="*.txt").collect()}
    assert names == {"reviews/dt=2016-02-11/part-a.txt", "reviews/dt=2016-02-11/part-b.txt"}


def test_dictionary_lines_keep_carriage_returns_and_flag_encoding(spark, scratch):
    root = os.path.join(scratch, "dictionaries")
    _write(os.path.join(root, "dict", "视听", "镜头.txt"), "镜头\r\n运镜\r\n".encode())
    _write(os.path.join(root, "dict", "视听", "音乐.txt"), "配乐\n".encode("gbk"))
    rows = {(r.file_path, r.line_no): (r.value, r.valid_utf8)
            for r in read_dictionary_files(spark, root).collect()}
    assert rows[("dict/视听/镜头.txt", 1)] == ("镜头\r", True)
    assert rows[("dict/视听/镜头.txt", 2)] == ("运镜\r", True)
    assert rows[("dict/视听/音乐.txt", 1)][1] is False
