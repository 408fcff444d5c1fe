"""Operators on small tables with odd rows, compared with plain Python."""

import base64
import hashlib
import math
import os
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from casetrends.llm import exact, language, leaks, near, packing, scoring, tokens, toxicity, urls, warc
from casetrends.llm.components import components
from casetrends.llm.text import tokenizer
from tests.conftest import data_dir

WORDS = [f"word{k}" for k in range(400)]


def run_of(start: int, n: int = 60) -> str:
    return " ".join(WORDS[(start * 7 + k * 3) % 400] for k in range(n))


#: Made-up texts: nulls, empty ones, copies, near copies and a long one.
TEXTS = [None, "", " \n", "One two", "one TWO", run_of(1), run_of(1).upper(), run_of(1) + " more", run_of(2), run_of(2, 9000), "é!"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 2 else None, i, i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int, words int")


def empty(docs):
    return docs.where("false")


def test_exact_copies(docs):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact.copies(docs).collect()}
    texts = [(t or "").lower() if (t or "").isascii() else t for t in TEXTS]
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if other == text]
        assert got[i] == (max(same), len(same), i == max(same), hashlib.sha256(text.encode()).hexdigest())
    assert exact.distinct_texts(docs.unionAll(docs)).count() == len(set(texts))
    assert exact.copies(empty(docs)).count() == 0


def test_near_copies(docs):
    got = {r.doc_id: (r.class_id, r.links) for r in near.near_duplicates(docs).collect()}
    assert got == {0: (0, 0), 1: (1, 0), 2: (2, 0), 3: (3, 1), 4: (3, 1), 5: (5, 2), 6: (5, 2), 7: (5, 2), 8: (8, 0), 9: (9, 0),
                   10: (10, 0)}
    assert near.one_of_each(docs).columns == docs.columns


def test_components(spark):
    edges = [(k, k + 1) for k in range(20)] + [(30, 31), (33, 31), (40, 40)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 21)}, 31: 30, 33: 30}


def test_token_files_and_packing(docs, tmp_path):
    folder = os.environ["TOKENIZER_DIR"]
    for name, end in (("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 1)):
        ids = [tokenizer(os.path.join(folder, name)).encode(t or "", add_special_tokens=False).ids + [end] for t in TEXTS]
        sums = [zlib.crc32(b"".join(i.to_bytes(4, "little") for i in own)) for own in ids]
        if end == 2:
            target = str(tmp_path / "ids")
            tokens.write_ids(docs, target, os.path.join(folder, name))
            got = sorted((r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in tokens.read_ids(docs.sparkSession, target).collect())
            assert got == [(i, sum(map(len, ids[:i])), len(ids[i]), sums[i]) for i in range(len(ids))]
        else:
            rows = packing.packed(docs).collect()
            assert {r.doc_id: r.ids_crc32 for r in rows if r.length == len(ids[r.doc_id])}.items() <= dict(enumerate(sums)).items()
            assert sum(r.length for r in rows) == sum(map(len, ids))
            for sequence in {r.sequence_id for r in rows}:
                own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
                assert [a for a, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 4096


def test_archives_survive_magic_inside_pages(spark, tmp_path):
    # A made-up page that holds a whole record of its own.
    fake = "WARC/1.1\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    html = [None, "", "same", "same", f"x{fake}y{fake}", "WARC/1.", "é"]
    pages = spark.createDataFrame(list(enumerate(html)), "page_id long, html string").withColumn("url", F.lit(None).cast("string"))
    warc.write_archives(pages.coalesce(1), str(tmp_path / "warc"))
    got = {r.page_id: tuple(r)[1:] for r in warc.with_revisits(warc.read_records(spark, str(tmp_path / "warc"))).collect()}
    for i, page in enumerate(html):
        body = (page or "").encode()
        last = max(j for j, other in enumerate(html) if (other or "") == (page or ""))
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert got[i] == (len(body), digest, *(("response", None) if last == i else ("revisit", last)))


def test_leaks_and_languages(docs):
    benchmark = docs.sparkSession.createDataFrame([(1, run_of(2, 30)), (2, None), (3, "a b")], "item_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in leaks.with_leaks(docs, benchmark, ["doc_id"]).collect()}
    assert found[8] == [1] and 1 in found[9] and not found[0] and not found[10]
    guess = {r.doc_id: r.lang_pred for r in language.identify(docs, {"xx": b"word1 word2", "yy": b"zzz"}, ["doc_id"]).collect()}
    assert guess[0] == guess[1] == guess[2] == "und" and guess[5] == "xx"
    assert {r.lang_pred for r in language.identify(docs, {}, ["doc_id"]).collect()} == {"und"}


def test_large_benchmarks_are_searched_in_parts(docs, monkeypatch):
    benchmark = docs.sparkSession.createDataFrame(
        [(k, run_of(k, 20)) for k in range(12)] + [(12, run_of(2, 30))], "item_id long, text string")

    def found():
        rows = leaks.with_leaks(docs, benchmark, ["doc_id", F.col("text").alias("kept")]).collect()
        return {r.doc_id: (r.kept, sorted(set(map(tuple, r.leaks)))) for r in rows}

    at_once = found()
    assert {i for i, _, _ in at_once[8][1]} >= {2, 12} and len(at_once) == len(TEXTS)
    monkeypatch.setattr(leaks, "MAX_ITEMS", 3)
    assert found() == at_once


def test_held_out_rows_are_predicted_well(spark):
    folder = data_dir("sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = language.document_languages(spark, folder).where("held_out").join(truth, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_scores(docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = {r.doc_id: r for r in scoring.scored(docs, F.col("doc_id").isin(3, 4), vocabulary, ["doc_id"]).collect()}
    # Training tokens: one, two and the end, twice each.
    assert (rows[0].n_tokens, rows[0].n_known, rows[3].n_known, rows[8].n_known, rows[8].train_tokens) == (1, 1, 3, 1, 6)
    assert abs(rows[0].base_score - math.log10(2.1 / 6.4)) < 1e-9
    assert all(-math.inf < r.score <= 0 for r in rows.values()) 


def test_scores_learn_from_the_ends_of_long_texts(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # The pattern stands only behind the first 4,000 characters.
    pattern = "red green blue red blue green " * 10
    docs = spark.createDataFrame([(0, run_of(1, 600) + " " + pattern * 20), (1, pattern)], "doc_id long, text string")
    rows = {r.doc_id: r for r in scoring.scored(docs, F.col("doc_id") == 0, vocabulary, ["doc_id"]).collect()}
    guess = -math.log10(tokenizer(vocabulary).get_vocab_size())
    assert rows[1].score / rows[1].n_tokens > guess


@pytest.mark.parametrize("job, statement, table", [
    (exact.exact_duplicates, exact.EXACT_DUPLICATES_SQL, "documents"), (urls.page_verdicts, urls.PAGE_VERDICTS_SQL, "pages")])
def test_jobs_equal_their_statements(spark, odd, job, statement, table):
    found = job(spark, odd)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{odd}/{table}.parquet'")
    want = con.execute(f"SELECT {', '.join(found.columns)} FROM ({statement})").fetchall()
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))


def test_ids_stay_exact_beside_a_null(spark, tmp_path):
    large = [2**60 + 1, 2**60 + 3, None]
    docs = spark.createDataFrame([(i, f"text {k}") for k, i in enumerate(large)], "doc_id long, text string")
    assert {r.doc_id for r in packing.packed(docs).collect()} == set(large)
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.col("text").alias("html"))
    warc.write_archives(pages.coalesce(1), str(tmp_path / "warc"))
    assert {r.page_id for r in warc.read_records(spark, str(tmp_path / "warc")).collect()} == set(large)


def test_nothing_is_toxic_without_labels(spark, docs, tmp_path):
    labels = "doc_id long, quality int, toxic int"
    for name, rows in (("none", []), ("clean", [(k, 1, 0) for k in range(11)]), ("toxic", [(k, 1, 1) for k in range(11)])):
        spark.createDataFrame(rows, labels).write.parquet(str(tmp_path / name / "labels.parquet"))
        kept = toxicity.without_toxic(spark, docs, str(tmp_path / name))
        assert kept.columns == docs.columns and kept.count() == len(TEXTS)


def test_one_of_each_with_clashing_columns(docs):
    more = docs.withColumn("gone_id", F.lit(1)).withColumn("class_id", F.lit(2))
    kept = near.one_of_each(more)
    assert kept.columns == more.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 5, 8, 9, 10]


def test_languages_are_learned_from_all_parts_of_texts(spark):
    # Only the ends of these made-up texts differ between the languages.
    rows = [(lang, "same words here " * 100 + word * 400 + str(k)) for k in range(30) for lang, word in (("xx", "abra "), ("yy", "kelu "))]
    known = language.references(spark.createDataFrame(rows, "lang string, text string"))
    assert b"abra" in known["xx"] and b"kelu" in known["yy"] and b"kelu" not in known["xx"]


def test_packing_search_ends_and_keeps_all_pieces():
    sizes = np.random.default_rng(1).integers(1, 4096, 3000)
    bins = packing.improve(packing.best_fit(sizes), sizes)
    assert sorted(i for own in bins for i in own) == list(range(3000)) and all(sizes[own].sum() <= 4096 for own in bins)
