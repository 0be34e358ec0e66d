"""Corpus operators against brute-force versions, round trips and held-out accuracy, on small and odd rows."""

import hashlib
import os
import random
import re
import sys
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from coldtrace.llm import decontamination, jobs, personal_data, pieces, repeated_text, simhash, suffix_tree_lm, token_files, top_k, toxicity, warc

# Texts made up for the tests: random words, copies, near copies, nulls, ties and odd characters.
SCHEMA = "doc_id long, text string, component_id long, batch string"


def texts():
    rng = random.Random(5)
    words = ["the", "of", "Ärger", "rivel", "mon", "tasper", "quil", "dorn", "é", "lum"] + [f"w{k}x" for k in range(200)]
    made = [" ".join(rng.choices(words, k=rng.choice((1, 2, 30, 200)))) for _ in range(40)]
    near = made[6] + " end"
    return [*made, made[3], made[3], near, "", None, " \t\n", "x" * 3000, "a  b\n\n c 　 <|endoftext|> ▁ 😀", made[5] + made[7], "señor's café¿qué? naïve&&& x²y ªb Ǆo! don't.(É)"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, 1, "b") for k, t in enumerate(texts())] + [(None, "no id at all", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_match_all_pairs(documents, nothing):
    rows = simhash.near_duplicates(documents).collect()
    assert len(rows) == documents.count()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows if r.doc_id is not None}
    group = {d: d for d in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == group
    assert prints[texts().index("")] == 0
    assert simhash.near_duplicates(nothing).count() == 0


def test_one_document_of_each_group_stays(documents):
    kept = simhash.one_of_each(documents.unionByName(documents.where("doc_id = 3")))
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(3) == 1 and 40 not in ids and ids.count(None) == 1


def test_unrelated_texts_under_one_id_all_stay(spark):
    # Made-up texts: ids 5 and 7 repeat; the second text of 5 is a copy of document 2.
    rows = [(5, "red fox runs home"), (5, "blue sea at night"), (2, "blue sea at night"), (7, "old oak tree"), (7, "old oak tree"), (7, "seven wide rivers meet")]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted({rows[0], *rows[2:]})


def test_large_groups_of_fingerprints_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 5)
    values = [0b1111 << 60 | 1 << k for k in range(40)]
    links = simhash.fingerprint_links(spark.createDataFrame([(k, v - (1 << 64)) for k, v in enumerate(values)], "id long, fingerprint long"))
    assert {r.component for r in simhash.connected_components(links).collect()} == {0}


def test_index_finds_every_pair_within_the_limit():
    rng = np.random.default_rng(1)
    values = np.unique(np.concatenate([base ^ (np.uint64(1) << rng.integers(0, 64, 30, dtype=np.uint64)) for base in rng.integers(0, 2**63, 20, dtype=np.uint64)]))
    found = set(zip(*(x.tolist() for x in simhash.GrayIndex(values).search(values, 3)), strict=True))
    assert found == {(a, b) for a in range(len(values)) for b in np.flatnonzero(np.bitwise_count(values ^ values[a]) <= 3).tolist()}


def test_top_k_matches_all_products(spark, monkeypatch):
    rng = np.random.default_rng(2)
    monkeypatch.setattr(top_k, "LEAF", 8)  # so that small tables make deep trees
    rows = [(k, [float(x) for x in rng.normal(size=6).astype(np.float32)]) for k in range(300)]
    rows += [(300, rows[0][1]), (301, rows[0][1]), (350, None), (400, [float("nan")] * 6), (450, [None] * 6)]
    vectors = top_k.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = {tuple(r) for r in top_k.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()}
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows[:302]}
    wanted = set()
    for q in range(0, 301, 50):
        order = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        wanted |= {(q, n, i, -s) for n, (s, i) in enumerate(order, 1)}
    assert found == wanted
    assert top_k.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_queries_are_sent_only_to_groups_that_can_hold_a_match(spark, monkeypatch):
    # Made-up vectors in 20 narrow clusters; one of them holds a third of all rows and is split over tasks.
    for name, size in (("GROUP", 20), ("VECTORS", 50), ("QUERIES", 5), ("LEAF", 8)):
        monkeypatch.setattr(top_k, name, size)
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(20, 8)) * 1000
    rows = {k: np.floor(middles[k // 20 % 20 if k % 3 else 0] + rng.normal(size=8) * 5).astype(int) for k in range(900)}
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in rows.items()], "vec_id long, vector array<long>")
    queries = vectors.where("vec_id % 20 = 0")
    wanted = {(q, n, i, s) for q in rows if q % 20 == 0 for n, (s, i) in enumerate(sorted(((int(rows[q] @ v), i) for i, v in rows.items() if i != q), key=lambda x: (-x[0], x[1]))[:5], 1)}
    sent, real = [], top_k.visits
    monkeypatch.setattr(top_k, "visits", lambda *a: sent.append(real(*a)) or sent[-1])
    assert {tuple(r) for r in top_k.top_k(vectors, queries, 5).collect()} == wanted
    groups = top_k.grouped(vectors.selectExpr("vec_id", "cast(vector as array<double>) as vector"))[1]
    visited = sum(len(r["groups"]) for table in sent for r in table.collect())
    assert visited < 0.4 * 45 * len(groups.centres)


def test_edited_items_are_found_and_other_texts_left_alone(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [(k, " ".join(word() for _ in range(30))) for k in range(20)] + [(20, ""), (21, None)]
    rows = []
    for k, text in items[:20]:
        words = text.split()
        words[rng.randrange(30)] = "changed"
        del words[rng.randrange(29)]
        rows.append((k, " ".join([word() for _ in range(40)] + words + [word() for _ in range(9)])))
    rows += [(100 + k, " ".join(word() for _ in range(80))) for k in range(20)] + [(200, None), (201, "")]
    documents, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in decontamination.find_items(documents, benchmark).collect()}
    assert found.keys() == {(k, k) for k in range(20)} and set(found.values()) <= {1, 2}
    assert {r.doc_id for r in decontamination.without_items(documents, benchmark).collect()} == {d for d, _ in rows[20:]}
    assert decontamination.find_items(documents, benchmark.limit(0)).count() == 0


def test_language_model_is_a_distribution_and_beats_single_words(spark, documents, nothing):
    rng = random.Random(4)
    rows = [(k, " ".join(rng.choice(("red fox", "blue sea", "old oak tree")) for _ in range(60))) for k in range(60)]
    tree, weights = suffix_tree_lm.fit(spark.createDataFrame(rows[:50], "doc_id long, text string"))
    table = {r.key: r for r in weights.collect()}
    assert any(r.base > 0 > r.passed for r in table.values())
    own = lambda key: table[key].own if key in table else 0.0
    vocabulary = ["red", "fox", "blue", "sea", "old", "oak", "tree", ""]
    for before in ("red", "oak", "old"):
        after = 0
        for word in vocabulary:
            keys = suffix_tree_lm.word_keys([[before.encode(), word.encode()]])[0]
            pair = suffix_tree_lm.joined_keys(keys[:1], keys[1:]).view(np.int64)[0]
            first, second = keys.view(np.int64).tolist()
            after += tree.unknown() * 10 ** (own(second) + table[first].passed + own(int(pair)))
        assert 0.9 < after <= 1 + 1e-9
    for r in suffix_tree_lm.score(spark.createDataFrame(rows[50:], "doc_id long, text string"), tree, weights).collect():
        assert r.score > r.base_score / 2 and r.n_known == r.n_tokens
    assert suffix_tree_lm.score(documents, tree, weights).count() == documents.count()
    empty = suffix_tree_lm.fit(nothing)
    assert all(r.n_known == 0 for r in suffix_tree_lm.score(documents, *empty).collect())


@pytest.mark.parametrize("held", [0, 20, 3_000_000])
def test_language_model_learns_rare_words_from_context(spark, monkeypatch, held):
    monkeypatch.setattr(suffix_tree_lm, "HELD", held)
    rng = random.Random(8)
    rows = [(k, " ".join(rng.choices("abcdefgh", k=1000)) + " quib zorn" * (k % 12 == 0)) for k in range(60)]
    model = suffix_tree_lm.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.doc_id: r for r in suffix_tree_lm.score(spark.createDataFrame([(1, "a quib zorn"), (2, "a zorn quib")], "doc_id long, text string"), *model).collect()}
    assert found[1].score > found[2].score + 3 and found[1].n_known == found[2].n_known == 4


@pytest.mark.parametrize("numbered", [0, 20, 1_000_000])
def test_language_model_counts_every_run(spark, documents, monkeypatch, numbered):
    monkeypatch.setattr(suffix_tree_lm, "NUMBERED", numbered)
    level = suffix_tree_lm.count_words(documents).where("n >= 3")
    words = suffix_tree_lm.numbered_words(level)
    assert len(words) <= numbered + 1
    split = [suffix_tree_lm.tokens(r.text) for r in documents.collect()]
    for length in (2, 3):
        level = suffix_tree_lm.count_runs(documents, length, level, words, 7)
        wanted = Counter(run for t in split for run in zip(*(t[k:] for k in range(length)), strict=False))
        assert sorted(r.n for r in level.collect()) == sorted(n for n in wanted.values() if n >= 3)


def test_counts_of_runs_are_sent_in_few_bytes():
    rng = np.random.default_rng(0)
    runs = np.unique(rng.integers(0, 1 << 42, 20_000, dtype=np.uint64))
    columns = runs, np.zeros(len(runs), np.uint64), rng.integers(1, 3, len(runs))
    block = suffix_tree_lm.to_block(*columns)
    assert len(block) < 5 * len(runs)
    assert suffix_tree_lm.from_block(suffix_tree_lm.to_block(runs[:1]), 1, 1).tolist() == [[runs[0]]]
    assert all((a == b).all() for a, b in zip(suffix_tree_lm.from_block(block, len(runs), 3), columns, strict=True))


def test_repeated_passages_match_every_window(documents, nothing):
    first, wanted = {}, {}
    rows = [(k, (t or "").encode()) for k, t in enumerate(texts())]
    for k, t in rows:
        for i in range(len(t) - 49):
            first.setdefault(t[i : i + 50], k)
    for k, t in rows:
        gone = {j for i in range(len(t) - 49) if first[t[i : i + 50]] < k for j in range(i, i + 50)}
        kept = bytes(c for j, c in enumerate(t) if j not in gone)
        wanted[k] = (len(t), len(gone), sum(j - 1 not in gone for j in gone), hashlib.sha256(kept).hexdigest())
    found = {r.doc_id: tuple(r)[1:5] for r in repeated_text.without_repeats(documents).collect()}
    assert {k: v for k, v in found.items() if k is not None} == wanted
    assert repeated_text.without_repeats(nothing).count() == 0


def test_suffix_family_keeps_few_levels():
    family, rng, seen = repeated_text.SuffixFamily(), np.random.default_rng(0), set()
    for _ in range(60):
        keys = np.unique(rng.integers(0, 5000, 100, dtype=np.uint64))
        assert family.add(keys).tolist() == [k in seen for k in keys.tolist()]
        seen |= set(keys.tolist())
    assert len(family.levels) <= 8


def test_pieces_match_the_library_and_cover_the_text(documents, nothing):
    from sentencepiece import SentencePieceProcessor

    library, codec = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model")), pieces.PieceCodec(tokenizer("piece_bpe_32k.model"))
    for text in (t or "" for t in texts()):
        ids = codec.encode([text])[0]
        starts, ends = codec.spans(text, ids)
        assert ids == library.encode(text)
        assert b"".join(text.encode()[a:b] for a, b in zip(starts, ends, strict=True)) == text.encode()
    assert pieces.encode_pieces(documents, tokenizer("piece_bpe_32k.model")).count() == documents.count()
    assert pieces.piece_digests(nothing, tokenizer("piece_bpe_32k.model")).count() == 0
    spans = lambda rows: {r.doc_id: (r.ids, r.starts, r.ends) for r in rows.collect()}
    assert spans(pieces.tokenized(documents, tokenizer("piece_bpe_32k.model"))) == spans(pieces.encode_pieces(documents, tokenizer("piece_bpe_32k.model")))


def test_remembered_words_take_little_memory():
    codec = pieces.PieceCodec(tokenizer("piece_bpe_32k.model"))
    tracemalloc.start()
    try:
        for k in range(0, 300_000, 1000):
            codec.encode([" ".join(f"w{n}x" for n in range(k, k + 1000))])
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_map_matches_the_library(rule):
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

    library = SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=False, escape_whitespaces=False, remove_extra_whitespaces=True)
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(library.serialized_model_proto())
    for text in ("  Ｈello  Ⅳ ﬁne é ½ ", "ABC ß ㍿​　x", "", "  "):
        assert pieces.Normalizer(model.normalizer_spec).aligned(text)[0].decode() == library.normalize(text)


def test_personal_data_matches_plain_forms(spark):
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    # Addresses and numbers made up for the test.
    odd = ["a@b.c_d@e.f x@y 😀q@w.de", "+1 (017) 555-7713 é +49.30.1234567) +1", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.255", "1" * 30000, "4111 1111-1111 1111", "", None]
    rows = list(enumerate(odd)) + [(100 + k, f"text {k} my member number " + (f"+1 301 555 {1000 + k}" if k % 10 else f"QX{k}77812") + " thanks") for k in range(60)]
    found = {r.doc_id: r for r in personal_data.span_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k in (0, 1):
        wanted = ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, form in forms.items() for m in re.finditer(form, odd[k]) if kind == "email" or len(re.sub(r"\D", "", m[0])) > 8)
        assert found[k].spans == wanted and found[k].base_sha256 == hashlib.sha256(wanted.encode()).hexdigest()
    assert (found[0].n_email, found[1].n_phone, found[2].n_ip) == (3, 2, 3)
    assert found[2].spans == "ip:0:7,ip:8:15,ip:26:38" and found[4].n_card == 1 and found[3].spans == found[5].spans == found[6].spans == ""
    assert found[110].n_phone == 0 and found[110].spans == "phone:25:34"


def test_columns_named_like_internal_ones_pass_through(spark):
    text = "write to ann@example.com or 10.0.0.1, then bob@example.com."
    names = ["_row", "_email", "_base", "_spans", "_fingerprint", "document", "component", "kind", "before"]
    rows = [(k, text if k else None, *[f"{n}{k}" for n in names]) for k in range(3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names))
    clean = personal_data.redacted(df)
    assert clean.columns == df.columns
    out = {r.doc_id: tuple(r) for r in clean.collect()}
    assert out[1][1] == "write to [email] or [ip], then [email]." and out[0][1] is None
    assert all(out[r[0]][2:] == r[2:] for r in rows)
    kept = simhash.one_of_each(df)
    assert kept.columns == df.columns and sorted(tuple(r) for r in kept.collect()) == rows[:2]


def test_time_for_many_addresses_in_one_text_grows_with_their_number(spark):
    import time

    def seconds(n):
        text = " ".join(f"a{k}@b{k}.example" for k in range(n))
        df = spark.createDataFrame([(1, text)], "doc_id long, text string")
        start = time.perf_counter()
        assert personal_data.redacted(df).first().text == " ".join(["[email]"] * n)
        return time.perf_counter() - start

    seconds(100)
    assert seconds(20_000) < 4 * seconds(10_000)


def test_overlapping_spans_are_replaced_once(spark):
    # Made-up spans; the second begins within the first, and portions end between them.
    text = "0123456789" * 200
    spans = [(k, 0, k + (7 if k % 20 == 0 else 3)) for k in range(0, 1990, 5)]
    df = spark.createDataFrame([(text, spans)], "text string, spans array<struct<start: bigint, kind: int, end: bigint>>")
    wanted, at = "", 0
    for start, _, end in spans:
        if start >= at:
            wanted += text[at:start] + "[email]"
        at = max(at, end)
    from pyspark.sql import functions as F

    assert df.select(personal_data._replaced(F.col("text"), "spans")).first()[0] == wanted + text[at:]


def test_token_files_round_trip(documents, nothing):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    found, start = {r.doc_id: r for r in token_files.token_files(documents, tokenizer("byte_bpe_50k.json")).collect()}, 0
    for key, text in [(None, "no id at all"), *enumerate(texts())]:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found[key]) == (key, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.token_files(nothing, tokenizer("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 1024, 1025, 5000])
@pytest.mark.parametrize("most", [1, 2, 50_000, 2**32])
def test_blocks_restore_any_ids(n, most):
    ids = np.random.default_rng(n).integers(0, most, n, dtype=np.uint64).astype(np.uint32)
    ids[::97] //= 5
    assert (token_files.read_file(b"".join(token_files.file_parts(ids, [7], [n])))[0] == ids).all()


def test_toxicity_on_held_out_documents(spark, nothing):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    rows = [(k, " ".join([word() for _ in range(50)] + ["zonkhead", word(), "zonkface", "vilegrub"] * (k % 5 == 0)), k % 5 == 0) for k in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, bad boolean")
    labels = documents.selectExpr("doc_id", "cast(bad as int) as toxic").unionByName(spark.createDataFrame([(None, 1), (5000, None)], "doc_id long, toxic int"))
    model = toxicity.fit(documents, labels.where("doc_id is null or doc_id < 300"))
    assert all((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in toxicity.score_documents(documents, model).collect())
    score, spans = model.score("Abc ZONKHEAD def")
    assert spans == [(4, 12)] and 0 <= model.score("")[0] < 0.5
    assert toxicity.fit(nothing, labels).score("zonkhead")[0] < 0.5


def test_toxicity_curve_learns_from_whole_texts(spark, monkeypatch):
    seen, fit_logistic = [], toxicity.fit_logistic
    monkeypatch.setattr(toxicity, "fit_logistic", lambda x, y: seen.append(x) or fit_logistic(x, y))
    # Made-up words: stretches of evidence far apart, and one long stretch.
    texts = [("zonkhead" + " abc" * 12 + " ") * n for n in (50, 150)] * 10 + ["zonkhead " * n for n in (500, 1500)] * 10 + ["abc def"] * 60
    documents = spark.createDataFrame([(k, t, int(k < 40)) for k, t in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.fit(documents, documents.select("doc_id", "toxic"))
    assert np.allclose(np.sort(seen[0]), np.sort(np.log1p([model.tagged(t)[0] for t in texts])))
    assert len(set(np.round(seen[0], 6))) == 5


def test_archives_round_trip_and_reject_damage(spark, tmp_path):
    pages = [(3, "http://a.example/ü\r\nx", "<p>one</p>" * 20), (1, None, "<p>one</p>" * 20), (2, "http://b.example", None), (4, "", ""), (5, "u", "é" * 5000), (9, "v", "<p>one</p>" * 20)]
    rows = {r.page_id: r for r in warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {1: ("response", None), 3: ("revisit", 1), 9: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2), 5: ("response", None)}
    assert rows[5].payload_bytes == 10_000 and rows[3].payload_digest == warc.payload_digest(pages[0][2].encode())
    raw = b"".join(warc.compress([warc.record(1, "u", b"payload", None, warc.CAPTURED)]))
    (tmp_path / "cut").write_bytes(raw[:-9])
    with open(tmp_path / "cut", "rb") as stream, pytest.raises(ValueError, match="ends inside"):
        list(warc.frames(stream))
    with pytest.raises(ValueError, match="length"):
        warc.parse(warc.record(1, "u", b"payload", None, warc.CAPTURED)[:-5] + b"\r\n\r\n")


def test_pipeline_keeps_clean_documents(spark, small):
    import corpus_pipeline

    done = corpus_pipeline.run(spark, small)
    total = jobs._table(spark, small, "documents").count()
    assert 0.6 * total < done.count() < total and done.where("not lossless").count() == 0
