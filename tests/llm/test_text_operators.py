"""Operators on small made-up documents, with odd rows, against plain Python."""

import base64
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import (benchmark_overlap, byte_bpe, embedding_forest, language_id, ngram_join, preferences, quality,
                           repeated_passages, token_shards, toxicity)
from shelfwise.llm.selection import maybe_among

DOCS = "doc_id long, text string, a long, items string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near and exact copies, a shared passage, null, empty and blank ones."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(900)]
    shared = rng.choices(words, k=40)
    found = {i: rng.choices(words, k=rng.randint(1, 300)) for i in range(60)}
    for i in range(60, 75):
        found[i] = list(found[7])
        found[i][rng.randrange(len(found[i]))] = "Changed"
    for i in range(75, 80):
        found[i] = found[3]
    for i in range(80, 100):
        found[i] = rng.choices(words, k=60) + shared + rng.choices(words, k=60)
    found = {i: " ".join(w).replace("a", "A", 1) for i, w in found.items()}
    return found | {100: None, 101: "", 102: " \n\t ", 103: "one", 104: "ONE", 105: "été  naïve x " * 3000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], DOCS).repartition(3).cache()


def by_id(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def split(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("block_elements", [ngram_join.BLOCK_ELEMENTS, 900, 30])
def test_similar_documents(docs, texts, block_elements):
    sets = {}
    for i, t in texts.items():
        w = [x.decode().translate(str.maketrans("A", "a")).lower() for x in split(t)]
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:  # spreads the smallest id along all links
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                    root[i] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = by_id(ngram_join.similar_documents(docs, block_elements=block_elements))
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}


def test_large_groups_are_sent_once(spark):
    """Made-up near copies of one text, and some that only a chain of others links to it."""
    rng = random.Random(12)
    text = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(120)]
    rows = []
    for i in range(600):
        words = list(text)
        words[rng.randrange(120)] = f"w{i}"
        rows.append((i, " ".join(words)))
    for i in range(40):  # ever longer ends differ
        rows.append((600 + i, " ".join(text[:120 - 2 * i] + [f"z{k}" for k in range(2 * i)])))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r[1] for r in by_id(ngram_join.similar_documents(df, block_elements=5000)).values()} == {0}
    members = spark.createDataFrame([(i, 116, item, 0, 1) for i in range(600) for item in range(20)],
                                    "doc_id long, size long, item long, least long, times long")
    placed = ngram_join.beside_alike(members, 5000)
    assert placed.count() == 600 + 14 - 1 and placed.groupBy("place", "low").count().where("count > 70").count() == 0
    # All but two are linked: the others need not meet again.
    labelled = members.where("item = 0").selectExpr("*", "if(doc_id < 598, 0, doc_id) AS label")
    assert ngram_join.between_groups(labelled, 5000).count() == 598 + 2 * 15


def test_common_passages_do_not_tie_documents_together(spark):
    """Made-up elements: all documents hold the first 13, pairs of them share 14 or more in all."""
    rows = [(d, 100, 14, 400, 1, 0, item) for d in range(400) for item in range(13)]
    rows += [(d, 100, 14, 2, 1, d - d % 2, 100 + d // 2) for d in range(400)]
    members = spark.createDataFrame(rows, "doc_id long, size long, least_shared int, n long, times long, least long, item long")
    near = ngram_join.hanging_together(ngram_join.least_widespread(members))
    assert sorted(r.ids for r in near.groupBy("place").agg(F.sort_array(F.collect_list("doc_id")).alias("ids")).collect()) == \
        [[d, d + 1] for d in range(0, 400, 2)]


def test_rows_that_may_be_among_ids(spark):
    rows = spark.range(-2000, 2000).selectExpr("if(id = 0, null, id) AS doc_id", "id % 3 AS a")
    found = maybe_among(rows, rows.where("a = 1").select("doc_id"), "listed")
    assert found.columns == ["doc_id", "a", "listed"] and found.count() == 4000
    assert found.where("a = 1 AND NOT listed").count() == 0 and found.where("a <> 1 AND listed").count() < 40


def test_windows_are_computed_once(docs):
    """One pass finds the repeated windows, one cuts them."""
    plan = repeated_passages.without_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 2


def test_without_repeats(docs, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        w = split(texts[i])
        gone = set()
        for k in range(len(w) - 19):
            window = tuple(w[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    assert by_id(repeated_passages.without_repeats(docs)) == expected
    kept = by_id(repeated_passages.without_repeats(docs, keep_layout=True))
    assert kept[100][2] is None and kept[102][2] == " \n\t "
    named = docs.withColumnRenamed("a", "sharing").withColumn("sharing", F.lit("y"))
    assert {r[3:] for r in by_id(repeated_passages.without_repeats(named, others=["items", "sharing"])).values()} == {("x", "y")}


def test_byte_bpe_round_trip(docs, texts):
    import tiktoken
    with open(byte_bpe.rank_file_path(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, (ids, decoded) in by_id(byte_bpe.decode(byte_bpe.encode(docs))).items():
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(texts[i] or "")
        assert decoded == (texts[i] or "").encode()


def test_token_shards(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    path = str(tmp_path / "shards")
    token_shards.write_shards(docs, path)
    found, start = by_id(token_shards.scan_documents(spark, path)), 0
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [1]
        assert found[i] == (start, len(ids), zlib.crc32(np.asarray(ids, "<u4").tobytes()))
        start += len(ids)
    some = by_id(token_shards.read_documents(spark, path, [3, 100, 5000]))
    assert set(some) == {3, 100} and some[100] == ([1],)
    # Equal rows that fill a shard each stay two rows.
    same = spark.createDataFrame([(7, "one two three")] * 2 + [(8, None)], "doc_id long, text string")
    token_shards.write_shards(same, str(tmp_path / "small"), shard_tokens=3)
    assert sorted((r.doc_id, r.start) for r in token_shards.scan_documents(spark, str(tmp_path / "small")).collect()) == [(7, 0), (7, 4), (8, 8)]


def test_words_are_encoded_as_whole_texts_are():
    """Made-up texts of letters, signs, accents and white space in any order."""
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    rng = random.Random(11)
    parts = ["a", "B", "H\u0331", "J\u030c", "\u0130", "e\u0301", "\u00c9", ",", ".", "'s", "'S", "'", "9", "\u00b2", "\u212a", "\u4e2d",
             "\u0939\u093f", "\u00a0", "\u0085", " ", " ", "\n", "\x1c", "\x00", "<|endoftext|>", "</w>", "\u0338", "=", "\u03a3", "x" * 50]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)] + [None, ""]
    for text, ids in zip(texts, token_shards.encode_texts(texts, definition)):
        assert np.frombuffer(ids, "<u2").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_benchmark_overlaps(spark):
    rng = random.Random(5)
    item = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(25))
    changed = item.replace(item[40:42], "zz", 1).upper()
    rows = [(1, f"before, {item}. after"), (2, f"x {changed} y"), (3, item[:60]), (4, None), (5, ""), (6, item[::-1])]
    benchmark = spark.createDataFrame([(9, item), (9, item), (10, None), (11, "short")], "item_id long, text string")
    found = by_id(benchmark_overlap.benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark))
    assert set(found) == {1, 2} and found[1] == (9, 0) and 1 <= found[2][1] <= 4


def test_near_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((400, 16))
    x[200:300] = x[:100] + 0.15 * rng.standard_normal((100, 16))
    x[300:320] = x[5]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None])]
    found = by_id(embedding_forest.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")))
    u = x / np.linalg.norm(x, axis=1)[:, None]
    links = (u @ u.T >= 0.95).sum(axis=1) - 1
    assert [found[i][0] for i in range(400)] == links.tolist()
    assert all(found[i] == (0, i, True) for i in range(900, 904))


def test_benchmark_passages_from_any_start():
    rng = random.Random(8)
    item, other = ("".join(rng.choices("abcdefgh ", k=n)).replace("  ", "ab").encode() for n in (394, 900))
    passages = benchmark_overlap.Passages([(1, item), (2, other), (3, item[:90][::-1])])
    for start in range(0, 195, 7):
        assert passages.found_in(b"x" * start + item[start:start + 200] + b"yy") == {1: 0}
        assert passages.found_in(b"x" * 50 + item[start:start + 150] + b"yy" * 50) == {}
    for start in (0, 333, 650):
        changed = bytearray(other[start:start + 200])
        changed[20::40] = b"zzzzz"
        fewest = min(benchmark_overlap.edits(other[s:s + 200], b"q" * 300 + changed + b"q" * 300) for s in range(max(0, start - 30), start + 31))
        assert passages.found_in(b"q" * 300 + changed + b"q" * 300) == {2: fewest}


def all_pairs(x):
    u = x / np.linalg.norm(x, axis=1)[:, None]
    return ((u @ u.T >= 0.95).sum(axis=1) - 1).tolist()


def test_links_within_a_dense_group(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((9000, 64))
    x[:5000] = x[0] + 0.2 * rng.standard_normal((5000, 64))  # different vectors, most of them near one another
    x[5000:5300] = x[6000:6300] + 0.2 * rng.standard_normal((300, 64))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = by_id(embedding_forest.near_vectors(rows))
    assert [found[i][0] for i in range(len(x))] == all_pairs(x)
    assert {found[i][1] for i in range(5000)} == {0}


def test_near_vectors_of_several_lengths(spark):
    rng = np.random.default_rng(6)
    parts = {0: rng.standard_normal((60, 16)), 100: rng.standard_normal((40, 24)), 200: rng.standard_normal((3, 5))}
    for x in parts.values():
        x[1:3] = x[0] + 0.05 * rng.standard_normal((2, x.shape[1]))
    rows = [(at + i, v.tolist()) for at, x in parts.items() for i, v in enumerate(x)]
    found = by_id(embedding_forest.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")))
    for at, x in parts.items():
        assert [found[at + i][0] for i in range(len(x))] == all_pairs(x)
        assert found[at + 2] == (2, at, False)


def test_corpus_stages_with_repeated_rows_and_null_ids(spark, tmp_path):
    # Made-up documents: three equal rows, two without an id, one of them with a benchmark item.
    rng = random.Random(9)
    one, two, three, item = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n)) for n in (60, 50, 40, 20))
    rows = [(1, one, "en", "web", 359, 5)] * 3 + [(2, two, "en", None, 299, None), (None, three, None, "web", 239, 6),
                                                  (None, f"{three} {item}", "en", "web", 359, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row int")
    spark.createDataFrame([(5, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = {"near duplicates": [rows[0], *rows[3:]], "repeated passages": [rows[0], *rows[3:]], "benchmark passages": [rows[0], *rows[3:5]]}
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert sorted(map(tuple, docs.collect()), key=repr) == sorted(left[name], key=repr)
    assert corpus_pipeline.to_token_ids(spark, docs, str(tmp_path)).count() == 3


def test_preference_pairs(spark):
    # Made-up chat turns.
    talk = [("user", "Hi"), ("assistant", "Hello <|end|>"), ("user", "Why?"), ("assistant", "So.")]
    rows = [(1, talk, talk[:3] + [("assistant", "No.")]), (2, talk, talk), (3, talk, talk[:1]), (4, None, []), (5, [(None, None)], None)]
    turns = "array<struct<role:string,text:string>>"
    found = {r.pair_id: r for r in preferences.formatted_pairs(
        spark.createDataFrame(rows, f"pair_id long, chosen {turns}, rejected {turns}")).collect()}
    assert found[1].prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello < |end|><|end|>\n<|user|>\nWhy?<|end|>\n"
    assert [found[1].chosen[p.start:p.end] for p in found[1].chosen_parts] == ["So.<|end|>\n"]
    assert found[2].chosen == found[2].rejected == found[3].rejected == found[4].prompt == ""
    assert len(found[3].chosen_parts) == 2 and found[5].chosen == "<|user|>\n<|end|>\n"


def test_classifiers_on_held_out_documents(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(800):
        lang, syllables = (("xx", ["ka", "lo", "mi"]), ("yy", ["str", "ung", "eb"]))[i % 2]
        words = ["".join(rng.choices(syllables, k=3)) for _ in range(40)]
        toxic, good = int(i % 5 == 0), int(i % 3 > 0)
        words += ["idiot", "scum"] * toxic + words[:1] * 80 * (1 - good)
        rows.append((i, " ".join(words), lang))
        labels.append((i, good, toxic))
    # Clean texts in a row stay clean, however long; toxic ones stay toxic.
    clean, bad = (" ".join(t for i, t, _ in rows if (i % 5 == 0) == toxic) for toxic in (False, True))
    rows += [(2000, clean * 10, "xx"), (2001, bad * 3, "xx")]
    rows += [(1000, None, None), (1001, "", "xx"), (1002, "123 !", "yy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    toxic = by_id(toxicity.toxicity_scores(docs, labels))
    good = by_id(quality.quality_scores(docs, labels))
    language = by_id(language_id.languages_of(docs))
    held = [i for i in range(800) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert all(toxic[i][0] and (toxic[i][1] >= 0.3) == (i % 5 == 0) for i in held)
    assert toxic[2000][1] < 0.1 and toxic[2001][1] > 0.5
    assert {r.doc_id for r in toxicity.without_toxic(docs.where("doc_id >= 1000"), labels).collect()} == {1000, 1001, 1002, 2000}
    assert all((good[i][1] >= 0.7) == (i % 3 > 0) for i in held)
    assert all(language[i][1] == ("xx", "yy")[i % 2] for i in held)
    assert [language[i][1] for i in (1000, 1001, 1002)] == ["und"] * 3


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for df in (ngram_join.similar_documents(docs), repeated_passages.without_repeats(docs), byte_bpe.encode(docs),
               toxicity.toxicity_scores(docs, labels), quality.quality_scores(docs, labels), language_id.languages_of(docs),
               benchmark_overlap.benchmark_overlaps(docs, benchmark), embedding_forest.near_vectors(vectors)):
        assert df.count() == 0
