"""Profiles per file keep one small row per file in a task, instead of sorting its lines."""

from viewcast.operators import corpus


def test_profile_per_file_sorts_no_lines(spark, monkeypatch, capsys):
    stored = []

    def store(df, keep=corpus.reliable_checkpoint):
        stored.append(df)
        return keep(df)

    monkeypatch.setattr(corpus, "reliable_checkpoint", store)
    lines = [("a", "en Red_Bird 5 1"), ("a", "en Blue_Bark 7 1"), ("a", "en Longestword x 1"), ("b", "bad"), ("c", "en __ -3 1")]
    found = corpus.hourly_profile(spark.createDataFrame(lines * 2, "file_name string, line string")).collect()
    assert {tuple(r) for r in found} == {("a", 7, "Bark", 4), ("b", 0, "", 0), ("c", 0, "", 0)}
    stored[0].explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
