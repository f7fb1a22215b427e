"""What each stage of the corpus pipeline keeps, on small made-up documents with odd rows."""

import random

import pytest

import corpus_pipeline as pipeline

# Column names that operators use themselves.
NAMES = ["n_lines", "n_removed", "repeated", "_language", "_contaminated", "text_key", "size", "a.b"]
ITEM = "one two three four five six seven eight nine ten eleven"


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source) with more columns that hold their own name and the id."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in NAMES)
    return spark.createDataFrame([(i, t, lang, s, len(t or ""), *[f"{n} {i}" for n in NAMES]) for i, t, lang, s in rows], schema)


def words(rng, made_of, n):
    return " ".join("".join(rng.choices(made_of, k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def benchmark_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(spark, stage, rows, data_dir=""):
    """The documents that a stage keeps, after a look at their other columns."""
    docs = documents(spark, rows)
    out = stage(spark, docs, data_dir)
    assert out.columns[: len(docs.columns)] == docs.columns
    found = out.collect()
    assert all(r[n] == f"{n} {r.doc_id}" for r in found for n in NAMES)
    return found


def test_languages(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, ["ka", "to", "mi"] if i % 2 else ["sch", "ung", "ein"], 30), "aa" if i % 2 else "bb", "s") for i in range(200)]
    odd = [(900, None, "aa", "s"), (901, "", "aa", "s"), (902, "12 34", "aa", "s"), (903, words(rng, ["жо", "щу"], 30), None, "s")]
    assert {r.doc_id for r in kept(spark, pipeline.known_languages, rows + odd)} == set(range(200))


def test_lines(spark):
    line = "a line of more than five words"
    rows = [(1, f"{line}\nown", "aa", "s"), (2, f"x\n{line}", "aa", "s"), (3, line, "aa", "s"), (4, None, "aa", "s"), (5, "", "aa", "s")]
    assert {(r.doc_id, r.text, r.n_chars) for r in kept(spark, pipeline.distinct_lines, rows)} == {(1, f"{line}\nown", 34), (2, "x", 1)}


def test_near_copies(spark):
    rng = random.Random(2)
    text, other = words(rng, "abcdefgh", 400), words(rng, "abcdefgh", 400)
    rows = [(3, text, "aa", "s"), (2, text + " end", "aa", "s"), (5, other, "aa", "s"), (7, None, "aa", "s"), (8, "", "aa", "s"), (3, text, "aa", "s")]
    assert sorted(r.doc_id for r in kept(spark, pipeline.one_of_near_copies, rows)) == [2, 5, 7]


def test_benchmarks(spark, benchmark_dir):
    rows = [(1, f"before {ITEM} after", "aa", "s"), (2, "something else", "aa", "s"), (3, None, "aa", "s"), (4, "", "aa", "s"), (2, "something else", "aa", "s")]
    assert sorted(r.doc_id for r in kept(spark, pipeline.without_benchmarks, rows, benchmark_dir)) == [2, 2, 3, 4]


def test_mix(spark):
    rows = [(i, "word " * 20, "aa", "small" if i < 3 else "large") for i in range(60)] + [(90, None, "aa", None), (91, "", "aa", "small")]
    found = kept(spark, pipeline.mixed_sources, rows)
    assert {r.doc_id for r in found} <= set(range(60)) and all(0 < r.taken <= 60 for r in found)
    assert sum(r.taken for r in found if r.doc_id < 3) == 180


def test_a_column_that_a_stage_adds_is_refused(spark):
    docs = documents(spark, [(1, "a b", "aa", "s")]).withColumnRenamed("size", "taken")
    with pytest.raises(ValueError, match="taken"):
        pipeline.mixed_sources(spark, docs, "")


def test_empty_tables(spark, benchmark_dir):
    for _, stage in pipeline.STAGES:
        assert stage(spark, documents(spark, []), benchmark_dir).count() == 0
