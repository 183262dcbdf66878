import os

from paddock.session import checkpoint_root, store_tag


def test_store_tag_follows_the_files_not_the_spelling_of_the_path(spark, tmp_path, monkeypatch):
    store = tmp_path / "store"
    (store / "results.parquet").mkdir(parents=True)
    (store / "results.parquet" / "part-0").write_bytes(b"one")
    first = store_tag(spark, str(store))
    monkeypatch.chdir(tmp_path)
    assert store_tag(spark, str(store)) == store_tag(spark, f"file:{store}") == first

    (store / "results.parquet" / "part-0").write_bytes(b"three")
    changed = store_tag(spark, f"file:{store}")
    assert changed != first
    os.utime(store / "results.parquet" / "part-0", (1, 1))
    assert store_tag(spark, f"file:{store}") not in (first, changed)
    assert store_tag(spark, str(tmp_path / "absent")) != first


def test_a_later_session_finds_the_same_working_folder(spark, tmp_path):
    before = checkpoint_root(spark)
    try:
        found = []
        for _ in range(2):  # Spark makes a new random folder each time, as it does for each session.
            spark.sparkContext.setCheckpointDir(str(tmp_path))
            found.append((spark.sparkContext.getCheckpointDir(), checkpoint_root(spark)))
        assert found[0][0] != found[1][0]
        assert found[0][1] == found[1][1]
    finally:
        spark.sparkContext.setCheckpointDir(before)
