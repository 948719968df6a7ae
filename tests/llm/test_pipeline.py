"""The corpus pipeline stage by stage. All documents are made up for the test."""

from __future__ import annotations

import random
from pathlib import Path

import corpus_pipeline as pipeline

from tierload.session import new_work_dir

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, `row` string, `a.b` int"


def corpus() -> tuple[list[tuple], list[tuple]]:
    """Documents in two invented languages with the odd ones among them, and benchmark items."""
    rng = random.Random(5)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randrange(4, 9)))
    words = {lang: [word(letters) for _ in range(400)] for lang, letters in {"xa": "aeiotrnsl", "xb": "uozgkdwbm"}.items()}
    say = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    texts = {i: (f"{say(lang, 40)}\n{say(lang, 30)}", lang) for i, lang in enumerate(["xa", "xb"] * 60)}
    item = say("xa", 30)
    texts |= {200: (None, "xa"), 201: ("", None), 202: ("12 - 34 !", "xb"),
              203: texts[0],                                              # a copy
              204: (f"{texts[1][0].splitlines()[0]}\n{say('xb', 50)}", "xb"),  # repeats one line
              205: (f"{say('xa', 20)} {item} {say('xa', 20)}", "xa"),     # holds a benchmark item
              206: (say("xb", 20_000), "xb")}
    rows = [(i, t, lang, "web" if i % 3 else "books", len(t or ""), "r", i) for i, (t, lang) in texts.items()]
    return rows, [("item", item), ("none", None)]


def ids(df) -> list[int]:
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_each_stage_and_the_whole(spark, tmp_path):
    rows, items = corpus()
    docs = spark.createDataFrame(rows, COLUMNS).repartition(4)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = {r[0]: r[1] for r in rows}
    known = [i for i in texts if i not in (200, 201, 202)]
    want = {"language": known, "repeated lines": [i for i in known if i != 203], "near-duplicates": [i for i in known if i != 203],
            "benchmarks": [i for i in known if i not in (203, 205)]}
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "a.b"]
        assert ids(docs) == sorted(want[name]), name
    after = {r["doc_id"]: r for r in docs.collect()}
    assert after[204]["text"] == texts[204].splitlines()[1] and after[204]["n_chars"] == len(after[204]["text"])
    assert all(r["text"] == texts[i] for i, r in after.items() if i != 204)
    mixed = pipeline.run(spark, str(tmp_path))
    assert set(ids(mixed)) <= set(want["benchmarks"]) and len(set(ids(mixed))) > 60


def test_stages_on_an_empty_table(spark, tmp_path):
    rows, items = corpus()
    spark.createDataFrame(rows[:1], COLUMNS).where("false").drop("n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    folder = Path(new_work_dir(spark, "x").removeprefix("file:")).parent
    before = set(folder.glob("*"))
    assert pipeline.run(spark, str(tmp_path)).count() == 0
    left = {p.name.rsplit("-", 1)[0] for p in set(folder.glob("*")) - before}
    assert "mix" in left and not left & {"language", "near-duplicates", "benchmarks"}  # a stage's files go with the next stage
