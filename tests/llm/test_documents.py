"""Operators over document text, against plain versions on small made-up rows."""

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from relkit.llm.components import components
from relkit.llm.fingerprints import GRAM, WINDOW, add_fingerprint, likeness, with_next
from relkit.llm.language import fit_languages, identify_languages, sample_texts
from relkit.llm.mixing import mix_sources, mixed_documents
from relkit.llm.packing import SEQUENCE, pack_documents
from relkit.llm.perplexity import judge_quality
from relkit.llm.personal_data import find_personal_data, mask_personal_data
from relkit.llm.repeats import remove_repeats
from relkit.llm.similarity import PART_BYTES, link_similar, shingle_sets, whole_sets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def made_up_texts():
    """Invented words: near copies, exact copies, shared passages, odd rows and one long text."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base = prose(120).split()
    passage = prose(40)
    texts = [None, "", " \n\t ", "one", "Two words", "Two words", "é", prose(9000)]
    for i in range(12):
        copy = list(base)
        for at in rng.sample(range(120), i // 3):
            copy[at] = "changed" + str(i)
        texts.append(" ".join(copy))
    texts += [prose(60) + " " + passage + " " + prose(30) for _ in range(5)]
    texts += [texts[-1], texts[7], "na " * 300, "na " * 200]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


def table(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "a", "b", None][i % 4], len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def rows_by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_shingle_sets_leave_a_task_in_parts():
    """Made-up texts, one of them null and one longer than a part."""
    texts = [" ".join(f"w{i * j}" for j in range(300)) for i in range(1000)] + [None, "long " * PART_BYTES]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    parts = list(whole_sets(iter([batch]), 5))
    assert max(part.nbytes for part in parts) < 8 * PART_BYTES < sum(part.nbytes for part in parts)
    got = pa.Table.from_batches(parts)
    assert got["id"].to_pylist() == list(range(len(texts)))
    assert got["shingles"].to_pylist() == [s.astype(np.int64).tolist() for s in shingle_sets(batch.column("text"), 5)]


@pytest.mark.parametrize("gram,percent", [(4, 85), (5, 80)])
def test_similar_documents_match_all_pairs(spark, texts, gram, percent):
    sets, root = [], list(range(len(texts)))
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + gram]) for i in range(max(1, len(w) - gram + 1))} if w else set())
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = rows_by_id(link_similar(table(spark, texts), gram=gram, percent=percent))
    assert len(got) == len(texts)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)
    }


@pytest.mark.parametrize("job", [link_similar, judge_quality])
def test_shuffle_files_go_while_a_job_of_many_actions_runs(spark, texts, job):
    def shuffled():
        blocks = spark._jsc.sc().env().blockManager().diskBlockManager().getAllBlocks().mkString(" ")
        return set(re.findall(r"shuffle_(\d+)_", blocks))

    docs, before = table(spark, texts).withColumn("trusted", F.lit(True)).localCheckpoint(), shuffled()
    found = job(docs)
    until = time.monotonic() + 20
    while (left := shuffled() - before) and time.monotonic() < until:  # files are removed in the background
        time.sleep(0.2)
    assert not left
    assert found.count() == found.count() == len(texts)


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)} | {i: 200 for i in (200, 201, 202)}


def test_repeated_passages_match_a_search_of_every_string(spark, texts):
    raw = [(t or "").encode() for t in texts]
    first = {}
    for i, b in enumerate(raw):
        for p in range(len(b) - 49):
            first.setdefault(b[p : p + 50], i)
    got = rows_by_id(remove_repeats(table(spark, texts)))
    assert len(got) == len(texts)
    for i, b in enumerate(raw):
        gone = np.zeros(len(b), dtype=bool)
        for p in range(len(b) - 49):
            if first[b[p : p + 50]] < i:
                gone[p : p + 50] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]).astype(int))).reshape(-1, 2).tolist()
        assert [[s["start"], s["end"]] for s in got[i]["spans"]] == edges
        assert got[i]["kept"] == bytes(x for x, g in zip(b, gone) if not g)


def test_long_lists_of_repeats_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr("relkit.llm.joins.BROADCAST_ROWS", 50)
    monkeypatch.setattr("relkit.llm.joins.BROADCAST_BYTES", 1000, raising=False)
    rng = random.Random(9)
    word = lambda n: "".join(rng.choices("abcdefghilmnoprstu", k=n))
    passages = [word(60) for _ in range(80)]
    texts = ["".join(p + word(30) for p in passages) for _ in range(2)]
    cut = remove_repeats(table(spark, texts))
    assert "strategy=broadcast" not in cut._jdf.queryExecution().analyzed().toString()
    got = rows_by_id(cut)
    assert len(got[1]["spans"]) == 80 and not got[0]["spans"]


def test_fingerprints_equal_for_equal_texts_and_near_for_edited_ones(spark, texts):
    marked = add_fingerprint(table(spark, texts), "text", "marks")
    got = rows_by_id(marked)
    assert got[4]["marks"] == got[5]["marks"] and got[0]["marks"] == got[1]["marks"] == []
    near = marked.select("doc_id", "marks").toDF("a", "x").crossJoin(marked.select("doc_id", "marks").toDF("b", "y"))
    near = {(r["a"], r["b"]): r["near"] for r in near.select("a", "b", likeness(F.col("x"), F.col("y")).alias("near")).collect()}
    assert near[8, 9] > 0.7 and near[8, 7] < 0.1 and near[7, 7] == 1.0


def test_fingerprints_hold_the_smallest_hash_of_every_window(spark, texts):
    rows = table(spark, texts[:6] + texts[8:12])
    hashes = rows.select("doc_id", F.explode_outer(F.expr(r"split(trim(both ' \n\t' from coalesce(text, '')), ' ')")).alias("w"))
    words = {}
    for r in hashes.where("w <> ''").collect():
        words.setdefault(r["doc_id"], []).append(r["w"])
    grams = {(i, p): w[p : p + GRAM] for i, w in words.items() for p in range(max(1, len(w) - GRAM + 1))}
    listed = spark.createDataFrame([(i, p, (g + [None] * GRAM)[:GRAM]) for (i, p), g in grams.items()], "i long, p int, g array<string>")
    hashed = {(r["i"], r["p"]): r["h"] % 2**64 >> 33 for r in listed.select("i", "p", F.xxhash64(*[F.col("g")[k] for k in range(GRAM)]).alias("h")).collect()}
    got = rows_by_id(add_fingerprint(rows, "text", "marks"))
    for i, row in got.items():
        own = [hashed[i, p] for p in range(len(words.get(i, []))) if (i, p) in hashed]
        windows = [range(max(0, e - WINDOW + 1), min(e + 1, len(own))) for e in range(len(own) + WINDOW - 1)] if own else []
        want = {min((own[p], -p) for p in w) for w in windows}
        assert {(m["hash"], -m["position"]) for m in row["marks"]} == want


def test_fingerprints_are_near_at_every_length_and_without_spaces(spark):
    rng = random.Random(2)  # invented words, and random ideographs
    prose = " ".join("".join(rng.choices("abcdefghil", k=5)) for _ in range(100))
    signs = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(2000))
    pairs = [(prose[:395], prose[:405], 0.9), (prose[:450], prose[:337], 0.7), (signs, signs[:900] + "x" + signs[901:], 0.95), (signs, signs[1:], 0.95)]
    df = spark.createDataFrame([(*p,) for p in pairs], "a string, b string, least double")
    df = add_fingerprint(add_fingerprint(df, "a", "x"), "b", "y")
    for r in df.select("least", likeness(F.col("x"), F.col("y")).alias("near")).collect():
        assert r["near"] > r["least"]


def test_next_row_wraps_around(spark):
    ids = spark.range(0, 500, 7).withColumnRenamed("id", "doc_id")
    got = {r["doc_id"]: r["next_doc_id"] for r in with_next(ids, "doc_id", ["doc_id"], F.lit(1)).collect()}
    order = sorted(got)
    assert got == dict(zip(order, order[1:] + order[:1])) and len(got) == 72


# Made up for the test: no address, number or key belongs to anyone.
PRIVATE = [
    ("mail a.b+c@mail.example.com_x@c.example now", {"email"}),
    ("from 10.0.0.255 or 10.0.0.256 or 1.2.3", {"ip"}),
    ("card 4111 1111 1111 1111, not 4111 1111 1111 1112", {"card"}),
    ("call +1 (017) 555-7713 or +12", {"phone"}),
    ("IBAN GB82 WEST 1234 5698 7654 32", {"iban"}),
    ('token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"', {"secret"}),
    ("an id 9f8e7d6c5b4a39281706f5e4d3c2b1a0 of a file", set()),
    (None, set()),
    ("", set()),
    ("1" * 30_000 + "@" + "a." * 5_000, set()),
]


def test_personal_data_kinds_and_masks(spark):
    docs = table(spark, [t for t, _ in PRIVATE])
    found, masked = rows_by_id(find_personal_data(docs)), rows_by_id(mask_personal_data(docs))
    for i, (text, kinds) in enumerate(PRIVATE[:-1]):
        assert {s["kind"] for s in found[i]["pii_spans"]} == kinds, text
        assert masked[i]["text"] == text or kinds
    assert masked[3]["text"] == "call <phone> or +12"
    assert masked[0]["size"] == "clash"


def test_many_matches_in_one_text_keep_their_places(spark):
    # Made-up addresses; every third one is out of range.
    parts = [f"é {'host' if i % 2 else 'at'} 10.{i % 256}.{i // 256}.{(7, 300, 9)[i % 3]}," for i in range(20_000)]
    text = "".join(parts)
    want = [m.span() for m in re.finditer(r"[0-9]+(?:\.[0-9]+){3}", text) if not m[0].endswith(".300")]
    docs = table(spark, [text])
    assert [(s["start"], s["end"]) for s in find_personal_data(docs).first()["pii_spans"] if s["kind"] == "ip"] == want
    masked = mask_personal_data(docs).first()["text"]
    assert masked == re.sub(r"[0-9]+(?:\.[0-9]+){3}", lambda m: m[0] if m[0].endswith(".300") else "<ip>", text)


def test_account_numbers_end_where_their_country_says(spark):
    # Made up for the test, after published sample numbers.
    numbers = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"]
    after = [" Please pay", " COBADEFFXXX", " 2024 was", " A", ", then", ""]
    texts = [f"IBAN {number}{rest}" for number in numbers for rest in after]
    masked = rows_by_id(mask_personal_data(table(spark, texts)))
    assert [masked[i]["text"] for i in range(len(texts))] == [f"IBAN <iban>{rest}" for _ in numbers for rest in after]


def test_source_mix_meets_targets_and_keeps_limits(spark, texts):
    docs = table(spark, texts)
    uses = mix_sources(docs).collect()
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert {r["doc_id"] for r in uses} == set(range(len(texts)))
    total = {r["source"]: r["target"] for r in uses}
    assert sum(total.values()) == pytest.approx(sum(words))
    for source, target in total.items():
        own = [r for r in uses if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(target, abs=1)
        assert target <= 3 * own[0]["source_size"] + 1e-6
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r["text"] or "").split()) for r in mixed.collect()) == sum(r["taken"] for r in uses)


def test_packed_pieces_rebuild_every_document(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["don't !'t 'sa rock'n'roll 12a,b", "x<|endoftext|>y", "İ ΑΣ é Á b", *texts]
    ids = [np.array(e.ids + [1], dtype="<u4") for e in Tokenizer.from_file(path).encode_batch([t or "" for t in odd], add_special_tokens=False)]
    pieces = pack_documents(table(spark, odd), path).collect()
    assert sum(p["length"] for p in pieces) == sum(map(len, ids))
    sequences = {}
    for p in pieces:
        own = ids[p["doc_id"]]
        assert p["doc_tokens"] == len(own)
        assert p["ids_crc32"] == zlib.crc32(own[p["start"] : p["start"] + p["length"]])
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= SEQUENCE


def test_quality_rejects_symbols_and_keeps_prose(spark, texts):
    noise = " ".join("#%&$@"[i % 5] * 3 + "Xq" for i in range(200))
    rows = [(i, "en", t, i % 2 == 0) for i, t in enumerate(texts)] + [(900, "en", noise, False), (901, "xx", "no trusted text", None)]
    got = rows_by_id(judge_quality(spark.createDataFrame(rows, "doc_id long, lang string, text string, trusted boolean")))
    assert len(got) == len(rows)
    assert not got[900]["keep"] and got[901]["keep"] and not got[0]["keep"]
    assert all(got[i]["keep"] for i in range(8, 20))


def test_quality_tells_junk_from_prose_beyond_ascii(spark):
    rng = random.Random(5)  # invented Cyrillic words, and the same letters shuffled between the spaces
    vocabulary = ["".join(rng.choice(("бвгдзк", "аеиоу")[i % 2]) for i in range(rng.randint(3, 7))) for _ in range(200)]
    prose = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(60)]
    letters = [rng.sample(t.replace(" ", ""), len(t.replace(" ", ""))) for t in prose[:10]]
    junk = [re.sub(r"\S", lambda _: own.pop(), t) for t, own in zip(prose, letters)]
    rows = [(i, "ru", t, i < 40) for i, t in enumerate(prose)] + [(100 + i, "ru", t, False) for i, t in enumerate(junk)]
    rows += [rows[50], rows[65]]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, lang string, text string, trusted boolean")).collect()
    assert len(got) == len(rows)
    assert not any(r["keep"] for r in got if r["doc_id"] >= 100)
    assert min(r["perplexity"] for r in got if r["doc_id"] >= 100) > 1.5 * max(r["perplexity"] for r in got if r["doc_id"] < 100)
    assert len({r["perplexity"] for r in got if r["doc_id"] == 50}) == 1


def test_languages_are_told_apart_on_held_out_rows(spark):
    rng = random.Random(3)
    words = {"aa": ["bolo", "tika", "runo", "sema"], "bb": ["schrat", "knolz", "pfirn", "zwick"], "cc": ["ñeque", "llayo", "cuiña", "oyez"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=20)), lang) for i, lang in enumerate(list(words) * 40)]
    rows += [(900, None, "aa"), (901, "12 34 !", "bb"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = rows_by_id(identify_languages(docs, F.col("doc_id") % 4 != 2))
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows[:120])
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (900, 901, 902))


def test_languages_are_learnt_from_distinct_texts(spark):
    rows = [("bolo tika runo", "aa")] * 3000 + [(f"sema {i} tika", "aa") for i in range(12)] + [(f"knolz {i} pfirn", "bb") for i in range(40)]
    picked = sample_texts(spark.createDataFrame(rows, "text string, lang string"), 20).collect()
    assert len(set(picked)) == len(picked) == 20
    assert sum(r["lang"] == "aa" for r in picked) == 10
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"), 20)
    assert model.languages == ["aa", "bb"]


def test_empty_tables_give_empty_results(spark):
    none = table(spark, ["x"]).where("doc_id < 0")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert link_similar(none).count() == 0
    assert remove_repeats(none).count() == 0
    assert find_personal_data(none).count() == 0
    assert mix_sources(none).count() == 0
    assert pack_documents(none, tokenizer).count() == 0
    assert judge_quality(none.withColumn("trusted", F.lit(True))).count() == 0
    assert identify_languages(none, F.lit(True)).count() == 0
    assert with_next(none, "doc_id", ["text"], F.lit(1)).count() == 0


def test_digest_of_an_empty_text_is_that_of_no_bytes(spark):
    kept = remove_repeats(table(spark, [None])).select(F.sha2("kept", 256)).first()[0]
    assert kept == hashlib.sha256(b"").hexdigest()
