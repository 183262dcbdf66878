import numpy as np

from paddock.llm import toxicity


def test_insults_that_few_documents_share_are_learnt(spark):
    # Made-up insults among made-up words; each insult is in fewer than one document in a hundred.
    rng = np.random.default_rng(1)
    insults = ["".join(rng.choice(list("bcdfghjklmnpqrstvxz"), 9)) for _ in range(12)]
    rows = []
    for i in range(1200):
        found = [f"w{rng.integers(300)}" for _ in range(40)]
        if i % 10 == 0:
            found[::8] = [insults[i // 10 % 12]] * 5
        rows.append((i, " ".join(found), int(i % 10 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learnt = data.doc_id % 7 != 3
    scored = toxicity.score_toxicity(data.select("doc_id", "text"), data.select("doc_id", "toxic"), learnt).select("document.doc_id", "score").collect()
    held = [(r[0] % 10 == 0, r[1]) for r in scored if r[0] % 7 == 3]
    assert np.mean([s >= 0.5 for t, s in held if t]) > 0.9 and np.mean([s >= 0.5 for t, s in held if not t]) < 0.05


def test_a_bounded_sample_holds_the_rare_label(spark):
    data = spark.range(1000).selectExpr("id AS doc_id", "int(id % 50 = 0) AS toxic")
    chosen, excess = toxicity.training_rows(data.select("doc_id"), data, 60)
    got = [r["toxic"] for r in chosen.collect()]
    assert len(got) == 60 and sum(got) == 20 and np.isclose(excess, np.log(20 / 40) - np.log(20 / 980))


def test_the_model_does_not_depend_on_how_rows_are_dealt(spark):
    # Made-up words; one of them marks the texts labelled toxic.
    rows = [(i, f"w{i % 13} w{i % 7} {'grumblesnark' if i % 3 == 0 else 'pleasant'}", int(i % 3 == 0)) for i in range(90)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    (first, a), (again, b) = (toxicity.fit(d.select("doc_id", "text"), d.select("doc_id", "toxic")) for d in (data.repartition(2), data.repartition(5, "text")))
    assert np.any(first) and np.array_equal(first, again) and a == b


def test_without_labelled_rows_every_text_scores_one_half(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(9, 1), (1, None)], "doc_id long, toxic int")
    assert [r["score"] for r in toxicity.score_toxicity(docs, labels).collect()] == [0.5, 0.5]
