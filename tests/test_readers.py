"""Raw-file readers number every line exactly, for gzipped files and for plain files cut into splits."""

from __future__ import annotations

import gzip
import os

from linkloom.sources import wat


def test_gzip_and_split_plain_files(spark, scratch):
    lines_a = [f"a line {i}" for i in range(500)]
    lines_b = [f"b {i} " + "x" * (i % 37) for i in range(20000)]
    path_a = os.path.join(scratch, "a.wat.gz")
    with gzip.open(path_a, "wt") as fh:
        fh.write("\n".join(lines_a) + "\n")
    path_b = os.path.join(scratch, "b.wat")
    with open(path_b, "w") as fh:
        fh.write("\n".join(lines_b) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = wat.read_wat_files(spark, [path_a, path_b]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r["file"]), {})[r["line_no"]] = r["line"]
    assert by_file["a.wat.gz"] == dict(enumerate(lines_a))
    assert by_file["b.wat"] == dict(enumerate(lines_b))
