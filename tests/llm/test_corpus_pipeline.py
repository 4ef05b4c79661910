"""Stages of the corpus pipeline on rows whose ids repeat or are missing; all texts are made up for the tests."""

import random

import corpus_pipeline


def prose(seed):
    rng = random.Random(seed)
    return "the " + " of ".join(f"w{rng.randrange(10_000)}" for _ in range(60))


def frame(spark, rows):
    rows = [(i, text, f"site{k}", len(text)) for k, (i, text) in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")


def left(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_quality_judges_rows_without_an_id(spark):
    good = [(1, prose(1)), (1, prose(1)), (None, prose(2))]
    docs = frame(spark, [*good, (None, "too short"), (1, "short too")])
    assert left(corpus_pipeline.drop_low_quality(spark, docs, "")) == sorted(good, key=str)


def test_boilerplate_stays_in_one_row(spark):
    notice = "We use cookies on this site."
    docs = frame(spark, [(i, f"{prose(k)}\n{notice}") for k, i in enumerate([3, 3, None, None, 4, 5])])
    texts = [r.text for r in corpus_pipeline.drop_boilerplate_lines(spark, docs, "").collect()]
    assert len(texts) == 6 and sum(notice in text for text in texts) == 1


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    docs = frame(spark, [(1, prose(1)), (1, prose(1)), (None, prose(1)), (None, prose(2)), (None, prose(2)), (None, prose(3))])
    assert left(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == sorted([(1, prose(1)), (None, prose(2)), (None, prose(3))], key=str)


def test_benchmark_passages_go_from_rows_without_an_id(spark, workdir):
    spark.createDataFrame([(1, prose(9))], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = frame(spark, [(None, prose(9)), (None, prose(1)), (2, prose(9)), (2, prose(3))])
    assert left(corpus_pipeline.drop_benchmark_passages(spark, docs, workdir)) == sorted([(None, prose(1)), (2, prose(3))], key=str)


def test_whole_run_packs_what_the_stages_keep(spark, workdir):
    rows = [(k, prose(k)) for k in range(8)] + [(8, prose(0)), (9, "too short"), (None, prose(20)), (11, prose(30)), (12, "")]
    frame(spark, rows).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, prose(30))], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, workdir).collect()
    assert {r.doc_id for r in pieces} - {0, 8} == {*range(1, 8), None} and len({r.doc_id for r in pieces} & {0, 8}) == 1
    assert sum(r.length for r in pieces) == sum({r.doc_id: r.doc_tokens for r in pieces}.values())
