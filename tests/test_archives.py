import zipfile

import pandas as pd

from blotter.sources.archives import LINES_AT_ONCE, _archive_lines, read_zipped_csv


def test_long_members_are_read_in_pieces(spark, tmp_path):
    size = 2 * LINES_AT_ONCE + 5
    text = "id,name\r\n" + "".join(f"{i},\u00e9{i}\n" for i in range(size)) + "\n7,last"
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as zf:
        zf.writestr("a.csv", text)
        zf.writestr("b.csv", "id,name\n-1,b")
    content = (tmp_path / "a.zip").read_bytes()
    parts = list(_archive_lines([pd.DataFrame({"path": ["a.zip"], "content": [content]})]))
    assert max(map(len, parts)) == LINES_AT_ONCE
    found = pd.concat(parts[:-1])
    assert found["line"].tolist() == text.splitlines() and found["line_no"].tolist() == list(range(size + 3))
    rows = read_zipped_csv(spark, str(tmp_path))
    assert rows.dtypes == [("id", "int"), ("name", "string")] and rows.count() == size + 2
