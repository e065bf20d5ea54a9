import zlib

from conftest import prose

from marquee.llm.toxicity import toxicity_scores


def test_held_out_accuracy(spark):
    # made-up insults; a toxic text has one of them, a harmless text has the harmless half of a pair
    insults = ["blorfy", "gruntish", "snerkling"]
    rows = []
    for i in range(600):
        words = prose(i, 60).split()
        if i % 4 == 0:
            words.insert(i % 50, insults[i % 3])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    scores = toxicity_scores(table.drop("toxic"), table.drop("text")).collect()
    assert len(scores) == 600
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scores)
    held = [r for r in scores if r.held_out]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) / len(held) > 0.95


def test_odd_and_empty_tables(spark, odd_rows):
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (None, 1), (4, None), (-5, 1)], "doc_id long, toxic int")
    scores = toxicity_scores(odd_rows, labels).collect()
    assert len(scores) == odd_rows.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores)
    assert {r.score for r in toxicity_scores(odd_rows, labels.limit(0)).collect()} == {0.5}
    assert toxicity_scores(odd_rows.limit(0), labels).count() == 0
