import corpus_pipeline
from conftest import prose
from pyspark.sql import functions as F

CLASHING = ["quality_stats", "quality_kept", "quality_band", "near_duplicates_kept_id", "slot", "place", "block", "row"]


def test_every_document_is_followed_through_the_stages(spark, odd_rows, tmp_path):
    """Odd rows, an address made up for the test, and columns named like those that the stages make."""
    note = "write to made.up@example.org now "
    extra = spark.createDataFrame([(900, note + prose(900, 80), "en", "s1", 1, 0, "")], odd_rows.schema)
    docs = odd_rows.union(extra).withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in CLASHING})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    before = docs
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, str(tmp_path))
        assert after.columns == docs.columns
        after.write.parquet(str(tmp_path / name))
        before = spark.read.parquet(str(tmp_path / name))
        kept[name] = {r.doc_id: r for r in before.collect()}
        assert all(r[c] == f"{c}{r.doc_id}" for r in kept[name].values() if r.doc_id is not None for c in CLASHING)

    assert 900 in kept["quality"] and all(r.text for r in kept["quality"].values())
    assert {3, 60} <= kept["quality"].keys()  # equal texts: the first stays
    assert 3 in kept["near_duplicates"] and 60 not in kept["near_duplicates"]
    assert kept["near_duplicates"].keys() < kept["quality"].keys()
    assert spark.read.parquet(str(tmp_path / "near_duplicates")).count() == len(kept["near_duplicates"])  # one row for each id
    assert "made.up@example.org" not in kept["personal_data"][900].text
    assert kept["mixing"] == kept["personal_data"]

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == kept["mixing"].keys()
    lengths = {}
    for p in pieces:
        lengths[p.doc_id] = lengths.get(p.doc_id, 0) + p.length
    assert all(lengths[p.doc_id] == p.doc_tokens for p in pieces)


def test_an_empty_table_gives_no_sequences(spark, odd_rows, tmp_path):
    odd_rows.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
