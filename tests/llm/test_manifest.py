import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from blotter.llm import manifest
from tests.llm.texts import SCHEMA, frame, odd_texts


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text=None):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"] if text is None else text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes, width):
    """Root and the siblings of every node, level by level, of a tree built in plain Python."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for start in range(0, len(nodes), width):
            run = nodes[start:start + width]
            for k in range(len(run)):
                for i in members[start + k]:
                    paths[i].append((run[:k], run[k + 1:]))
            above.append(digest(*run))
            joined.append([i for m in members[start:start + width] for i in m])
        nodes, members = above, joined
    return nodes[0], paths


def by_hand(rows, width):
    sources = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))):
        sources.setdefault(row["source"], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([leaf(r) for r in sources[s]], width) for s in order]
    root, tops = climb([t[0] for t in trees], width)
    return [(r["doc_id"], leaf(r), subroot, root, digest(*[d for before, after in path + top for d in before + after]))
            for s, (subroot, paths), top in zip(order, trees, tops) for r, path in zip(sources[s], paths)]


def report(docs, width):
    rows = manifest.manifest(docs.select("doc_id", "source", manifest.leaf_digest().alias("leaf")), width)
    return rows.select("doc_id", *[manifest.hex_text(c).alias(n) for n, c in {
        "leaf": F.col("leaf"), "subroot": F.col("subroot"), "root": F.col("root"),
        "proof": manifest.proof_digest(F.col("path"))}.items()]).collect()


def as_text(rows):
    return sorted(map(str, map(tuple, rows)))


@pytest.mark.parametrize("width", [2, 16])
def test_manifest_matches_plain_construction(spark, width):
    rows = [(i, t, "en" if i % 3 else None, ["a", "b", None, "é", "Z"][min(i % 11, 4)], i) for i, t in enumerate(odd_texts() * 5)]
    rows += [(500, "alone", None, "lone", None), (3, "again", "en", "a", 1), (3, "again", "en", "a", 1), (None, "x", "en", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert as_text(report(docs, width)) == as_text(by_hand([r.asDict() for r in docs.collect()], width))


def test_one_row_and_no_rows(spark):
    docs = frame(spark, ["A"], extra=True)
    assert as_text(report(docs, 16)) == as_text(by_hand([r.asDict() for r in docs.collect()], 16))
    assert report(docs.where("false"), 16) == []


def test_changed_rows_are_found_out(spark, sf001):
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = manifest.tamper_report(spark, sf001).collect()
    assert len(got) == len(docs) and len({r["root"] for r in got}) == 1
    for r in got:
        text = docs[r["doc_id"]]["text"]
        lowered = text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        drawn = zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0
        assert r["verified"] == (not drawn or lowered == text) == (r["folded_root"] == r["root"])
    assert as_text([tuple(r)[:5] for r in got]) == as_text(by_hand([r.asDict() for r in docs.values()], 16))
