"""The corpus pipeline's stages on made-up documents with odd rows."""

import corpus_pipeline
from tests.llm.test_corpus_operators import made_up

SCHEMA = "doc_id long, text string, n_chars long, row_key string, kept string"


def test_every_stage_copes_with_odd_rows(spark, scratch_dir):
    item = made_up(950, 60)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    good = {k: made_up(960 + k, 120) for k in range(6)}
    near = good[0].replace(good[0].split()[5], "changed", 1)
    rows = [*good.items(), (0, good[0]), (10, near), (None, made_up(980, 120)), (11, None), (12, ""), (13, "too short")]
    rows.append((14, f"{made_up(981, 60)} {item} {made_up(982, 60)}"))
    docs = spark.createDataFrame([(k, t, len(t or ""), "own", None) for k, t in rows], SCHEMA).repartition(2)
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        docs.write.parquet(f"{scratch_dir}/before {name}")
        docs = stage(spark, spark.read.parquet(f"{scratch_dir}/before {name}"), scratch_dir)
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "n_chars", "row_key", "kept"]
        ids[name] = sorted((r.doc_id for r in docs.select("doc_id").distinct().collect()), key=str)
    assert ids["quality rules"] == [0, 1, 10, 14, 2, 3, 4, 5, None]
    assert ids["near duplicates"] in ([0, 1, 14, 2, 3, 4, 5, None], [0, 1, 10, 14, 2, 3, 4, 5, None])
    assert ids["decontamination"] == ids["packing"] == [k for k in ids["near duplicates"] if k != 14]


def test_stages_take_empty_tables(spark, scratch_dir):
    spark.createDataFrame([(1, "text")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch_dir).count() == 0
