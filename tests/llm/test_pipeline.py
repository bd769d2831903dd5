"""The corpus pipeline on a small made-up corpus."""

import random
import uuid

import corpus_pipeline


def test_each_stage_takes_out_what_it_should(spark, documents, scratch):
    pick = random.Random(8)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 9))) for _ in range(2000)]
    fresh = lambda n: "".join(w + pick.choice(" " * 19 + "\n") for w in pick.choices(words, k=n)).capitalize() + "."
    texts = {i: fresh(120) for i in range(200)}
    bad = {i: " | ".join(pick.choices(words, k=60)) for i in range(200, 240)}
    question = fresh(30)
    near = texts[0].replace(texts[0].split()[7], "changed")
    planted = {300: texts[5], 301: texts[5].replace(" ", "\n ", 3), 302: near,
               303: fresh(60) + "\n" + question + "\n" + fresh(60), 304: None, 305: ""}
    folder = f"{scratch}/{uuid.uuid4().hex}"
    documents(texts | bad | planted).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(240)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    columns = spark.read.parquet(f"{folder}/documents.parquet").columns

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), [set(texts | bad | planted)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.collect()})
    assert kept[0] - kept[1] >= set(bad) and set(texts) | {300, 301, 302, 303} <= kept[1]
    assert kept[1] - kept[2] - {305} == {300, 301}
    assert kept[2] - kept[3] == {302}
    assert kept[3] - kept[4] == {303}
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == kept[4]
