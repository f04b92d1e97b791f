"""Text folders: line numbers of files that are read in pieces, and lines at a file's end."""
import os
import tempfile

import pytest

from sluice.sources.files import read_text_folder

# made-up file contents for the test
FILES = {
    "a.txt": "one\ntwo\r\n\n three ",
    "sub dir/b+c.txt": "ends with a line end\n",
    "sub dir/100%.txt": "\n\n",
    "empty.txt": "",
    "mark.txt": "﻿marked\nx\n",
    "long.txt": "\n".join("x" * (i % 97) + str(i) for i in range(5000)),
}


@pytest.mark.parametrize("piece", ["128m", "1k"])
def test_lines_keep_their_numbers_however_files_are_cut(spark, piece):
    root = tempfile.mkdtemp(prefix="text-", dir="/tmp")
    for name, text in FILES.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    try:
        got = sorted(tuple(r) for r in read_text_folder(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert got == sorted((name, n, line) for name, text in FILES.items()
                         for n, line in enumerate(text.removeprefix("﻿").split("\n"), 1))
