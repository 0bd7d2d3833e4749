"""The text operators against brute force, the tokenizers library and held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import tracemalloc
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.conftest import TEXTS
from workforce.llm import jobs
from workforce.llm.chunked_bpe import encode_documents, encoding_digests
from workforce.llm.exact_dedup import MARK_EXACT_COPIES_SQL, drop_exact_copies, mark_exact_copies
from workforce.llm.hyperminhash import drop_near_duplicates, near_duplicates
from workforce.llm.key_bitmap import parted
from workforce.llm.language_codes import codewords, fit_languages, identify_languages
from workforce.llm.line_frequency import LineRules, clean_documents, line_quality
from workforce.llm.poisson_mix import mix_sources, poisson_cdf
from workforce.llm.suffix_groups import END, remove_repeated_bytes, suffix_array
from workforce.llm import superkmers
from workforce.llm.superkmers import remove_repeated_words
from workforce.llm.token_coder import decode_block, encode_block
from workforce.llm.token_files import read_token_files, write_token_files
from workforce.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from workforce.operators.groups import connected_components

WORD = re.compile("[^\x20\x09-\x0D]+")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def texts():
    return [(i, t or "") for i, t in enumerate(TEXTS)]


def tokenizer(name):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("operator", [
    mark_exact_copies, drop_exact_copies, near_duplicates, drop_near_duplicates, line_quality, clean_documents, mix_sources,
    encode_documents, encoding_digests, remove_repeated_words, remove_repeated_bytes])
def test_empty_tables_and_rows_without_or_with_repeated_ids(no_docs, idless_docs, operator):
    assert operator(no_docs).count() == 0
    found = operator(idless_docs).count()
    assert found == 4 or operator in (drop_exact_copies, drop_near_duplicates, clean_documents, mix_sources)


def test_exact_copies(odd_docs, spark):
    documents = odd_docs.select("doc_id", "text").toPandas()
    want = sorted(duckdb.sql(MARK_EXACT_COPIES_SQL).fetchall(), key=repr)
    assert documents is not None and rows(mark_exact_copies(odd_docs)) == want
    left = drop_exact_copies(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == len({t or "" for t in TEXTS})


def test_rows_delivered_twice_stay_once(spark):
    docs = [(1, "a b"), (1, "a b"), (None, "c"), (None, "c"), (2, "d"), (3, "d"), (3, "d"), (4, "e")]
    left = drop_exact_copies(spark.createDataFrame(docs, "doc_id bigint, text string"))
    assert rows(left) == sorted([(1, "a b"), (None, "c"), (3, "d"), (4, "e")], key=repr)


def test_exact_copies_of_the_given_tables(spark, sf0001):
    documents = duckdb.read_parquet(f"{sf0001}/documents.parquet")
    assert documents is not None
    assert rows(jobs.exact_copies(spark, sf0001)) == sorted(duckdb.sql(MARK_EXACT_COPIES_SQL).fetchall(), key=repr)


@pytest.mark.parametrize("operator, left", [(drop_exact_copies, 401), (drop_near_duplicates, 401), (clean_documents, 400)])
def test_texts_that_nothing_is_decided_about_are_not_shuffled(spark, operator, left):
    # Made-up words of letters. The last hundred documents have one text, the others one each.
    docs = spark.range(0, 500, 1, 5).selectExpr("id AS doc_id", "'h' AS source", """concat_ws(' ', transform(sequence(1, 30),
        j -> translate(md5(string(least(id, 400) * 100 + j)), '0123456789', 'ghijklmnop'))) AS text""")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = operator(docs).select("doc_id", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(found) == left
    alone = {(r.part, r.doc_id // 100) for r in found if r.doc_id < 400}
    assert len(alone) == 4 == len({part for part, _ in alone})


def test_rows_are_parted_by_the_keys_they_may_match(spark):
    ids = [None, 0, -1, 1, -2**63, 2**63 - 1, 2**26, *range(1000, 3000)]
    docs = spark.createDataFrame([(i, "k", "b") for i in ids], "id bigint, key_bucket string, key_bits string")
    keys = [None, -1, -1, -2**63, 2**63 - 1, *range(1000, 3000, 7)]
    some, rest = parted(docs, F.col("id"), spark.createDataFrame([(k,) for k in keys], "id bigint"))
    # 2 ** 63 - 1 and -1 have the same place in the bitmap, as have 0, 2 ** 26 and -2 ** 63.
    assert {r.id for r in some.collect()} == {*keys, 0, 2**26} - {None}
    assert rows(some.unionByName(rest)) == rows(docs)


def shingles(text, width):
    lower = "".join(c.lower() if c.isascii() else c for c in text)
    words = WORD.findall(lower)
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicates_match_all_pairs(odd_docs):
    sets = {i: shingles(t, 2) for i, t in texts()}
    part = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    want = sorted(((i, len(s), part[i], part[i] == i) for i, s in sets.items()), key=repr)
    assert rows(near_duplicates(odd_docs, shingle_words=2)) == want


def test_close_pairs_within_a_template_family(spark):
    # Pages on one template are 0.796 alike. Some share two more word pairs with the page before: 0.814.
    template = " ".join(f"t{i}" for i in range(157))
    twins = range(100, 300, 5)
    docs = [(i, f"{template} a{i - (i in twins)} b{i - (i in twins)} " + " ".join(f"p{i}w{k}" for k in range(18))) for i in range(400)]
    found = near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string"), shingle_words=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - (i in twins) for i in range(400)}


def test_short_texts_and_their_copies_without_the_last_word(spark):
    docs = [(2 * i + cut, " ".join(f"s{i}w{k}" for k in range(11 - cut))) for i in range(200) for cut in (0, 1)]
    found = near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string"), shingle_words=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in range(400)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)]
    random.Random(1).shuffle(links)
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 if i < 100 else 100 for pair in links for i in pair}


def test_line_rules(spark, odd_docs):
    for r in line_quality(odd_docs).collect():
        text = TEXTS[r.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)), r.doc_id
    menu = "Home | Contact 12"
    docs = [(i, f"{menu}\n" + " ".join(chr(97 + i) * (j + 1) for j in range(30)), "h") for i in range(12)]
    docs += [(20, f"home |  contact 7\n{menu}\n" * 5 + "a b c", "h")]
    found = spark.createDataFrame(docs, "doc_id bigint, text string, source string")
    rules = LineRules(min_documents=5, min_words=3, max_repeated_percent=100)
    assert {r.doc_id for r in line_quality(found, rules).filter("not kept").collect()} == {20}
    assert all(menu not in r.text for r in clean_documents(found, rules).collect())


def test_lines_of_few_documents_of_a_large_host_are_removed(spark):
    # Eleven of 300 documents have the notice, ten have the motto.
    name = lambda i: "".join(chr(97 + int(c)) for c in str(i))
    text = lambda i: " ".join(name(i) + "x" * j for j in range(30)) + "\nA notice here" * (i < 11) + "\nA motto" * (i < 10)
    docs = spark.createDataFrame([(i, text(i), "h") for i in range(300)], "doc_id bigint, text string, source string")
    assert {r.doc_id: r.removed_words for r in line_quality(docs).collect()} == {i: 3 * (i < 11) for i in range(300)}
    assert {r.doc_id: r.text for r in clean_documents(docs).collect()} == {i: text(i).replace("\nA notice here", "") for i in range(300)}


def test_poisson_mix_meets_target_weights(spark):
    assert abs(sum(1 - p for p in poisson_cdf(2.5)) - 2.5) < 1e-9
    docs = spark.range(20_000).selectExpr("id AS doc_id", "if(id % 10 < 8, 'big', 'small') AS source", "'t' AS text")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    found = {r.source: r["count"] for r in mix_sources(docs, weights, copy_col="copy").groupBy("source").count().collect()}
    assert abs(found["big"] - 10_000) < 500 and abs(found["small"] - 10_000) < 700


def test_bpe_round_trip_equals_the_library(odd_docs):
    t, want = tokenizer("byte_bpe_50k.json"), []
    for i, text in texts():
        ids = t.encode(text, add_special_tokens=False).ids
        want.append((i, len(ids), sha(",".join(map(str, ids))), sha(t.decode(ids, skip_special_tokens=False))))
    assert rows(encoding_digests(odd_docs)) == sorted(want, key=repr)


@pytest.mark.parametrize("operator", [encode_documents, encoding_digests])
def test_encoding_takes_little_memory_beside_the_texts(odd_docs, monkeypatch, operator):
    monkeypatch.setattr(type(odd_docs), "mapInArrow", lambda rows, task, schema: task)
    task, text = operator(odd_docs), "some words of a made-up text, " * 100
    batch = lambda n: pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array([text] * n)], ["doc_id", "text"])
    list(task(iter([batch(1)])))  # loads the tokenizer
    tracemalloc.start()
    try:
        found = [i for part in task(iter([batch(680)])) for i in part.column(0).to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == list(range(680))
    assert peak < 60 << 20, peak


def test_token_files_give_back_all_ids(spark, odd_docs, tmp_path):
    write_token_files(odd_docs, f"{tmp_path}/ids", block_ids=500)
    t, start, want = tokenizer("word_bpe_49k.json"), 0, []
    for i, text in texts():
        ids = t.encode(text, add_special_tokens=False).ids + [1]
        want.append((i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert rows(read_token_files(spark, f"{tmp_path}/ids")) == sorted(want, key=repr)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 299), max_size=400), st.integers(1, 40))
def test_coder_round_trip(ids, repeat):
    ids = np.array(ids * repeat, np.int64)
    block = encode_block(ids, 300)
    assert np.array_equal(decode_block(block), ids)
    if len(ids):
        damaged = bytearray(block)
        damaged[9] ^= 1
        with pytest.raises(ValueError):
            decode_block(bytes(damaged))


@settings(max_examples=200, deadline=None)
@given(st.text("ab" + END, max_size=60))
def test_suffix_array(text):
    def suffix(i):
        end = text.find(END, i)
        return text[i:end if end >= 0 else len(text)], end if end >= 0 else len(text)
    assert suffix_array(text) == sorted((i for i, c in enumerate(text) if c != END), key=suffix)


def test_repeated_words_match_brute_force(odd_docs):
    seen, want = set(), []
    for i, text in texts():
        words = WORD.findall(text)
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            gone.update(range(k, k + 20) if window in seen else ())
            seen.add(window)
        want.append((i, len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone))))
    assert rows(remove_repeated_words(odd_docs, blocks=3)) == sorted(want, key=repr)


def test_repeated_bytes_match_brute_force(odd_docs):
    seen, want = set(), []
    for i, text in texts():
        data, own = text.encode(), set()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            own.add(data[k:k + 50])
            if data[k:k + 50] in seen:
                gone[k:k + 50] = b"\1" * 50
        seen |= own
        want.append((i, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha(bytes(b for b, g in zip(data, gone) if not g))))
    assert rows(remove_repeated_bytes(odd_docs, blocks=3)) == sorted(want, key=repr)


def test_blocks_of_texts_keep_their_size(spark, odd_docs, monkeypatch):
    want = rows(remove_repeated_bytes(odd_docs, blocks=3))
    size = sum(len(text.encode()) for _, text in texts())
    monkeypatch.setattr(superkmers, "TEXT_BYTES", size // 20)
    assert superkmers.block_count(odd_docs) >= 20
    assert rows(remove_repeated_bytes(odd_docs)) == want


def test_common_passages_are_found_when_dealt_by_window(spark):
    # More copies than a bucket takes under one minimiser, each between words of its own.
    passage = " ".join(f"p{i}" for i in range(25))
    docs = spark.createDataFrame([(i, f"x{i} y{i} {passage} z{i}") for i in range(700)], "doc_id bigint, text string")
    found = {r.doc_id: r.n_removed for r in remove_repeated_words(docs, blocks=4).collect()}
    assert found == {i: 25 if i else 0 for i in range(700)}


def test_languages_held_out(spark, sf001, odd_docs, no_docs):
    codes = codewords(6)
    assert min((codes[a] != codes[b]).sum() for a in range(6) for b in range(a)) >= 6
    found = jobs.languages(spark, sf001).join(jobs.documents(spark, sf001).select("doc_id", "lang"), "doc_id")
    found = found.filter("held_out and lang is not null").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97
    model = fit_languages(odd_docs)
    by_id = {r.doc_id: r.lang_pred for r in identify_languages(odd_docs, model).collect()}
    assert by_id[0] == by_id[1] == by_id[2] == "und" and by_id[3] == "en"
    assert {r.lang_pred for r in identify_languages(odd_docs, fit_languages(no_docs)).collect()} == {"und"}


def test_toxicity(spark, sf001, no_docs):
    # Insults made up for the test, plain and disguised, and a harmless phrase with one in it.
    bad = [(i, f"w{i} you idiot v{i}", 1) for i in range(30)]
    good = [(100 + i, f"w{i} you friend v{i} and more words", 0) for i in range(60)]
    model = fit_toxicity(spark.createDataFrame(bad + good, "doc_id bigint, text string, toxic int"))
    texts = [(1, "such an 1d10t here"), (2, "an idiot proof door"), (3, "a kind friend"), (4, None), (5, "")]
    found = {r.doc_id: r.predicted for r in score_toxicity(spark.createDataFrame(texts, "doc_id int, text string"), model).collect()}
    assert found == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0}
    empty = fit_toxicity(no_docs.selectExpr("doc_id", "text", "1 AS toxic"))
    assert score_toxicity(no_docs, empty).count() == 0
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    found = jobs.toxicity(spark, sf001).join(labels, "doc_id").filter("held_out").toPandas()
    assert found[found["predicted"] == 1]["toxic"].mean() > 0.9


def twisted_words():
    """Two different long words that every polynomial modulo a power of two takes for one."""
    a, b = "a", "b"
    for _ in range(10):
        a, b = a + b, b + a
    return a, b


def test_words_that_fool_polynomial_hashes(spark, tmp_path):
    a, b = twisted_words()
    run = " ".join(f"w{i}" for i in range(19))
    rows_ = [(0, f"{a} {run}"), (1, f"{b} {run}"), (2, f"{a} {b}"), (3, f"{b} {a}")]
    docs = spark.createDataFrame(rows_, "doc_id bigint, text string").coalesce(1)
    assert {r.doc_id: r.n_removed for r in remove_repeated_words(docs, blocks=2).collect()} == dict.fromkeys(range(4), 0)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, shingle_words=1).collect()}
    assert found == {0: (20, 0), 1: (20, 0), 2: (2, 2), 3: (2, 2)}
    write_token_files(docs, str(tmp_path / "ids"))
    got = {r.doc_id: r.ids_crc32 for r in read_token_files(spark, str(tmp_path / "ids")).collect()}
    library = tokenizer("word_bpe_49k.json")
    ids = {i: library.encode(t, add_special_tokens=False).ids + [1] for i, t in rows_}
    assert got == {i: zlib.crc32(struct.pack(f"<{len(x)}I", *x)) for i, x in ids.items()}


def test_many_exception_phrases_in_one_text(spark):
    """Made-up text: a long run of harmless phrases, and the same word alone once."""
    model = ToxicityModel({"clown": 1.0, "fish": 1.0}, ("clown fish",), np.array([-1.0, 2.0, 0.0]))
    spared, once = "clown fish " * 100_000, "clown fish " * 100_000 + "clown"
    docs = spark.createDataFrame([(0, spared), (1, once), (2, "")], "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert score[0] == score[2] < score[1]
