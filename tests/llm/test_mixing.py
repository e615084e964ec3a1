import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import mixing, near_copies
from tests.llm.texts import SCHEMA, frame, odd_texts, prose


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(i, 20 + i % 7) + (" | " if i % 4 == 0 else "") for i in range(1500)]
    return frame(spark, texts, extra=True)


def test_mix_meets_every_target(spark, docs):
    targets = {"source": spark.createDataFrame([("s0", 0.5), ("s1", 0.3), ("(none)", 0.2)], "source string, target double"),
               "language": spark.createDataFrame([("en", 0.5), ("(none)", 0.5)], "language string, target double"),
               "topic": spark.createDataFrame([("tabular", 0.4), ("general", 0.6)], "topic string, target double")}
    units = mixing.mixing_units(docs)
    cells = units.groupBy(*mixing.MARGINS).agg(F.sum("n_tokens").alias("n_tokens"))
    rates, total = mixing.rake(cells, targets), units.agg(F.sum("n_tokens")).first()[0]
    drawn = mixing.mix_to_targets(docs, targets=targets)
    for margin, target in targets.items():
        want = dict(target.collect())
        exact = dict(rates.groupBy(margin).agg(F.sum(F.col("rate") * F.col("n_tokens")) / total).collect())
        assert exact == pytest.approx(want, abs=1e-5)
        got = dict(drawn.groupBy(margin).agg(F.sum(F.col("copies") * F.col("n_tokens")) / total).collect())
        assert got == pytest.approx(want, abs=0.05)


def test_default_rates_keep_the_corpus_within_the_margins(spark):
    sizes = [("a", "x", "t", 4000), ("a", "y", "t", 900), ("b", "x", "u", 300), ("b", "y", "t", 900), ("b", "y", "u", 250),
             ("a", "x", "u", 1500), ("b", "x", "t", 1200), ("a", "y", "u", 200)]
    cells = spark.createDataFrame(sizes, "source string, language string, topic string, n_tokens long")
    rated = {tuple(r[m] for m in mixing.MARGINS): r["rate"] for r in mixing.default_rates(cells).collect()}
    total, weight = sum(n for *_, n in sizes), sum(n**0.7 for *_, n in sizes)
    for margin in range(3):
        for group in {cell[margin] for cell in sizes}:
            got = sum(rated[cell[:3]] * cell[3] for cell in sizes if cell[margin] == group) / total
            assert got == pytest.approx(sum(cell[3]**0.7 for cell in sizes if cell[margin] == group) / weight, abs=1e-5)
    # Raking multiplies by one factor per group, which leaves this ratio of rates at one; tempering alone does not.
    assert rated["a", "x", "t"] * rated["b", "y", "u"] / (rated["a", "x", "u"] * rated["b", "y", "t"]) == pytest.approx(1, rel=1e-6)


def test_contradicting_targets_raise(spark):
    cells = spark.createDataFrame([("a", "x", "t", 5), ("b", "y", "t", 5)], "source string, language string, topic string, n_tokens long")
    targets = {"source": spark.createDataFrame([("a", 0.9), ("b", 0.1)], "source string, target double"),
               "language": spark.createDataFrame([("x", 0.1), ("y", 0.9)], "language string, target double")}
    with pytest.raises(ValueError):
        mixing.rake(cells, targets, max_sweeps=3)


@pytest.mark.parametrize("strays", [0, 1])
def test_default_targets_agree_for_a_language_with_its_own_source(spark, strays):
    rows = [(i, prose(i, 20), "y" if i % 5 == 0 or i <= strays else "x", ("b", "a1", "a1", "a2", "a2")[i % 5], 0) for i in range(1000)]
    drawn = mixing.mix_to_targets(spark.createDataFrame(rows, SCHEMA))
    got = dict(drawn.groupBy("language").agg(F.sum(F.col("copies") * F.col("n_tokens")) / 20000).collect())
    sizes = {"b": 200, "a1": 400 - strays, "a2": 400, "stray": strays}
    want = (sizes["b"] ** 0.7 + sizes["stray"] ** 0.7) / sum(n ** 0.7 for n in sizes.values())
    assert got["y"] == pytest.approx(want, abs=0.04) and got["x"] == pytest.approx(1 - want, abs=0.04)


def test_odd_rows(spark):
    drawn = mixing.draw_documents(frame(spark, odd_texts(), extra=True), size=50.0)
    assert {r.doc_id for r in drawn.collect()} == set(range(17)) - {4, 5, 6, 16}
    assert mixing.draw_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pipeline_stages(spark, tmp_path):
    docs = frame(spark, odd_texts())
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, prose(4, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, str(tmp_path)), "test")
        assert docs.columns == [f.name for f in SCHEMA]
        kept.append({r.doc_id for r in docs.collect()})
    copies = {3, 9, 16}  # of 0, 8 and 4
    assert kept[0] == set(range(17)) and kept[1] == kept[0] - copies - {5} | {4}
    assert kept[2] == kept[1] - {13, 15}
    assert kept[3] == kept[2] - {2}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= kept[3]


def test_pipeline_drops_copies_of_80_percent(spark, tmp_path):
    base = prose(90, 204, 100_000).split()
    texts = [" ".join(base), " ".join([*base[:-20], *prose(91, 20, 100_000).split()])]  # 180 of 220 shingles in common
    kept = corpus_pipeline.without_near_copies(spark, frame(spark, texts), str(tmp_path))
    assert [r.doc_id for r in kept.collect()] == [0]


def test_bands_rarely_miss_a_pair_of_80_percent():
    assert (1 - 0.8 ** near_copies.BAND_ROWS) ** near_copies.BANDS < 1 / 80_000
