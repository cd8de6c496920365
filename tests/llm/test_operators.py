"""The corpus operators against plain versions, on rows that the tests make up.

The rows hold nulls, empty texts, repeated rows, a repeated id and a column whose name an
operator could want for itself."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import lzma
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainlens.llm import (
    decontamination, language_id, line_dedup, near_duplicates, piece_encoding, quality_classifier,
    quality_rules, secret_scan, substring_dedup, tables, token_store, word_ids)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words int"
RNG = np.random.default_rng(5)
VOCABULARY = ["".join(RNG.choice(list("aeioubcdfglmnprst"), 5)) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY, n))


LONG, PASSAGE = prose(3000), prose(40)
COPY = prose(120)
TEXTS = {1: COPY, 2: COPY, 3: COPY.replace(COPY.split()[60], "other", 1), 4: None, 5: "", 6: " \t\n", 7: "one two",
         8: LONG, 9: prose(30) + " " + PASSAGE + " " + prose(30), 10: PASSAGE + "\n" + prose(20), 11: prose(50),
         12: "a b c d e " * 30, 13: "é漢😀 x y\tz\r\n  end "}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s" if i % 2 else None, i) for i, t in TEXTS.items()]
    rows += [rows[0], (11, prose(25), "en", "s", 0), (None, PASSAGE, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text: str | None) -> list[str]:
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def tokenizer(name: str) -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_rules_count_like_a_plain_loop(spark, docs, empty):
    trusted = spark.createDataFrame([(1,), (8,)], "doc_id bigint")
    got = quality_rules.judge(docs, trusted).collect()
    assert len(got) == docs.count()
    by_id = {r.doc_id: r for r in got if r.doc_id in TEXTS and r.doc_id != 11}
    for i, row in by_id.items():
        words = split(TEXTS[i])
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen, covered = Counter(windows), set()
        for k, window in enumerate(windows):
            if seen[window] > 1:
                covered |= set(range(k, k + 5))
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.base_failed == (len(words) < 10 or 5 * len(covered) > len(words))
    kept = quality_rules.keep_good(docs, trusted)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in got)
    assert quality_rules.judge(empty, trusted).count() == 0


def test_every_document_labelled_good_is_trusted(spark):
    labels = spark.range(30_000).select(F.col("id").alias("doc_id"), (F.col("id") % 10 != 0).cast("int").alias("quality"))
    assert quality_rules.trusted_ids(labels.union(labels)).count() == 27_000


def test_boilerplate_is_judged_by_its_own_site(spark, empty):
    rows = [(i, f"menu\n{prose(9)}", "en", "a", 0) for i in range(20)]
    rows += [(99, f"menu\n{prose(9)}", "en", "b", 0), (100, None, "en", "a", 0)]
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: t if i > 90 else t.split("\n")[1] for i, t, *_ in rows}
    assert line_dedup.drop_boilerplate(empty).count() == 0


def test_small_sites_lose_their_boilerplate_too(spark):
    # a menu on every page of a small site, a footer on 4 of 50 pages, and a line that two pages share
    rows = [(i, f"menu\n{prose(9)}", "en", "small", 0) for i in range(3)]
    rows += [(i, f"{'footer' if i < 14 else 'shared' if i < 16 else i}\n{prose(9)}", "en", "large", 0) for i in range(10, 60)]
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: t.split("\n")[1] if i < 14 else t for i, t, *_ in rows}


def test_classes_of_a_group_whose_members_differ_from_each_other(spark, monkeypatch):
    # many small blocks, so that most links run between them
    monkeypatch.setattr(near_duplicates, "BLOCK_LOAD", 40_000)
    base, texts = prose(120).split(), []
    for _ in range(150):
        words = list(base)
        for at in RNG.integers(0, 120, RNG.integers(1, 6)):
            words[at] = "w" + str(RNG.integers(1000))
        texts.append(" ".join(words))
    bags = [Counter(tuple(t.split()[i:i + 5]) for i in range(116)) for t in texts]
    expected = list(range(150))
    for i in range(150):
        for j in range(i):
            shared = (bags[i] & bags[j]).total()
            if shared >= 0.8 * (232 - shared) and expected[i] != expected[j]:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if c == high else c for c in expected]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.classify(docs).collect()}
    assert len(set(expected)) > 5 and [got[i] for i in range(150)] == expected


def test_near_duplicates_and_the_one_that_stays(docs, empty):
    got = near_duplicates.classify(docs).collect()
    assert len(got) == docs.count()
    classes = {r.doc_id: r.class_id for r in got if r.doc_id}
    assert classes == {i: 1 if i in (2, 3) else i for i in TEXTS}
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect())[1] == 1
    assert {r.doc_id for r in kept.collect()} == {None, *TEXTS} - {2, 3}
    assert near_duplicates.classify(empty).count() == 0


def test_signatures_estimate_weighted_similarity():
    a = np.arange(1, 400, dtype=np.uint64)
    counts = np.where(a < 50, 5, 1), np.where(a < 50, 3, 1)
    marks = near_duplicates.signatures(2, np.repeat([0, 1], len(a)), np.tile(a, 2), np.concatenate(counts), 4000)
    exact = np.minimum(*counts).sum() / np.maximum(*counts).sum()
    assert abs((marks[0] == marks[1]).mean() - exact) < 0.03


def test_benchmark_passages_with_edits(spark, docs, empty):
    item = PASSAGE[:60].upper() + PASSAGE[62:]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "tiny"), (10, prose(40))], "item_id int, text string")
    found = decontamination.find_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(9, 7, 2), (10, 7, 2), (None, 7, 2)}
    clean = decontamination.drop_leaks(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 3
    assert decontamination.find_passages(empty, benchmark).count() == 0


def test_repeated_passages_go_from_later_documents(docs, empty):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    first: dict[tuple, int] = {}
    for i, text in sorted((r for r in rows if r[0]), key=lambda r: r[0]):
        words = split(text)
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    expected = Counter()
    for i, text in rows:
        words, cut = split(text), set()
        for k in range(len(words) - 12):
            if i and first[tuple(words[k:k + 13])] < i:
                cut |= set(range(k, k + 13))
        expected[i, " ".join(w for k, w in enumerate(words) if k not in cut), len(words), len(cut)] += 1
    assert Counter(tuple(r) for r in substring_dedup.remove_repeats(docs).collect()) == expected
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_token_store_round_trip(spark, docs, empty, scratch):
    path = tokenizer("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    token_store.write(docs, f"{scratch}/store", definition, 2)
    library, start = Tokenizer.from_file(path), 0
    rows = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    stored = {r.start: r for r in token_store.read(spark, f"{scratch}/store").collect()}
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (stored[start].doc_id, np.frombuffer(stored[start].ids, "<u4").tolist()) == (i, ids)
        start += len(ids)
    assert [r.doc_id for r in token_store.read(spark, f"{scratch}/store", 8).collect()] == [8]
    token_store.write(empty, f"{scratch}/empty", definition, 2)
    assert token_store.read(spark, f"{scratch}/empty").count() == 0


def test_token_ids_equal_the_library_for_odd_words(monkeypatch):
    monkeypatch.setattr(token_store, "KNOWN_BYTES", 2_000)
    monkeypatch.setattr(token_store, "PART_CHARS", 50)
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    encoder = token_store.Encoder(library.to_str(), 2)
    odd = ["it's.", "it'", "'s", "don't...", "e\u0301=\u0338", "a\u0301.", "\u03a3\u0391\u03a3.", "\u0130.", "\u0958.", "x<|endoftext|>",
           "<|startoftext|>.", "a.b.", "12.", "\u2167!", "\u6f22,", "\tA\r\n", "", "\u00a0b;", "\U0001f600?", "\\", "<|endoftext|", "\0."]
    for _ in range(300):
        text = " ".join(RNG.choice(odd + VOCABULARY[:30], 40))
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        assert np.frombuffer(encoder(text), "<u4").tolist() == ids, text


def test_words_of_latin_letters_need_only_the_model():
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    encoder, text = token_store.Encoder(library.to_str(), 2), "The \u00c9t\u00e9 stra\u00dfe \u012e\u0101 " + " ".join(VOCABULARY)
    encoder.tokenizer = None
    assert np.frombuffer(encoder(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids + [2]


def test_words_met_first_are_remembered_longest():
    known = word_ids.WordIds()
    for word in VOCABULARY:
        known.keep(word, b"1234")
    every = list(known.ids)
    known.make_room(known.held - 1)
    assert list(known.ids) == every[:len(every) // 2]
    known.make_room(0)
    assert (known.ids, known.held) == ({}, 0)


def test_piece_ids_equal_the_library_and_decode_to_the_text(docs, empty):
    with open(tokenizer("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    pieces, library = piece_encoding.load(model, merges=True), sentencepiece.SentencePieceProcessor(model_proto=model)
    got = piece_encoding.decode(piece_encoding.encode(docs, pieces), pieces).collect()
    texts = Counter(r.text or "" for r in docs.collect())
    assert Counter(r.text for r in got) == texts
    assert all(r.ids == library.encode(r.text) for r in got)
    assert piece_encoding.encode(empty, pieces).count() == 0


def test_texts_get_their_piece_ids_where_they_are_read(spark, monkeypatch):
    monkeypatch.setattr(piece_encoding, "KNOWN_BYTES", 2_000)
    with open(tokenizer("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    pieces, library = piece_encoding.load(model, merges=True), sentencepiece.SentencePieceProcessor(model_proto=model)
    plan = piece_encoding.encode(spark.range(9).selectExpr("id AS doc_id", "'a b' AS text"), pieces)
    assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()
    encoder = piece_encoding.Encoder(pieces)
    odd = ["aaaaa", "", "  b", "\n", "\n\n c", "\u2581", "\u6f22\u5b57\u304b\u306a", "\U0001f600?", "\t", "x" * 500, "abc" * 50, "\0."]
    for _ in range(50):
        text = " ".join(RNG.choice(odd + VOCABULARY[:30], 40))
        ids, = encoder([piece_encoding.split_words(text)])
        assert np.frombuffer(ids, np.int32).tolist() == library.encode(text), text


def test_viterbi_takes_the_path_of_best_score(spark):
    rows = [("a", 300, -3.0), ("b", 301, -3.0), ("ab", 302, -2.0), ("ba", 303, -1.0), ("aba", 304, -4.5)]
    pieces = piece_encoding.Pieces(rows, 3, False, frozenset({"ab", "ba"}))
    words = spark.createDataFrame([("abab",), ("aba",), ("b!",)], "word string")
    got = {r.word: r.ids for r in piece_encoding.encode_words(words, pieces).collect()}
    assert got == {"abab": [302, 302], "aba": [300, 303], "b!": [301, 3 + ord("!")]}


def test_secrets_behind_encodings(spark, docs, empty):
    # made-up credentials
    plain = "x token = abcdefghijkl"
    nested = "see dG9rZW4gPSBhYmNkZWZnaGlqa2w= and password%3Dhunter2hunter2"
    assert secret_scan.find(plain) == ([(2, 0, 22)], [(2, 0, 22)], 0)
    base, every, layers = secret_scan.find(nested)
    assert (base, [(kind, nested[a:b]) for a, kind, b in every], layers) == (
        [], [(0, "dG9rZW4gPSBhYmNkZWZnaGlqa2w"), (0, "password%3Dhunter2hunter2")], 2)
    assert secret_scan.find_secrets(docs).count() == docs.count()
    assert secret_scan.find_secrets(empty).count() == 0


def hidden(text: str) -> list[str]:
    return [text[a:b] for a, _, b in secret_scan.find(text)[1]]


def test_an_encoded_secret_is_reported_wherever_it_stands():
    # made-up credentials
    packed, escaped = "dG9rZW49YWJjZGVmZ2hpamts", "token%3Dabcdefghijkl"
    assert hidden(f"{packed} {escaped}\n\n{packed} x {escaped} {packed}") == [packed, escaped, packed, escaped, packed]


@pytest.mark.parametrize("odd", ["\u00a0", "\u3000", "\u200b", "\ufeff", "\0", "\udcff"])
def test_characters_that_do_not_print_hide_no_secret(odd):
    # made-up credentials
    data = f"{odd}a token=abcdefghijkl{odd}".encode("utf-8", "surrogateescape")
    for packed in (data, gzip.compress(data)):
        assert len(hidden("see " + base64.b64encode(packed).decode())) == 1


@pytest.mark.parametrize("text", [
    "&#34;password&#34;: &#34;hunter2hunter2", "password = %22hunter2hunter2", r"\x22password\x22 : \x22hunter2hunter2"])
def test_an_escaped_key_and_its_value_stay_together(text):
    # made-up credentials
    assert hidden(f"set {text} now") == [text[text.index("password"):]]


@pytest.mark.parametrize("end", ["\n", "\r\n", "\n    ", r"\n"])
def test_base64_over_several_lines(end):
    # made-up credentials
    secret = "token=" + "abcdefghijkl" * 9
    plain, packed = f"{prose(20)} {secret}".encode(), gzip.compress(f"{prose(90)} {secret}".encode())
    for data, start in ((plain, plain.index(b"token") * 8 // 6), (packed, 0)):
        digits = base64.b64encode(data).decode().rstrip("=")
        lines = [digits[i:i + 76] for i in range(0, len(digits), 76)]
        wrapped = end.join(lines)
        expected = wrapped[start + start // 76 * len(end):]
        assert hidden(f"{wrapped}\nand so on") == [expected]
        assert hidden(f"a-longer-word-before\n{wrapped}\nand so on") == [expected]


def test_compressed_text_is_read_to_its_end(monkeypatch):
    # made-up credentials, across and after the ends of pieces
    secret = b" token=abcdefghijkl "
    inner = base64.b64encode(gzip.compress(RNG.bytes(9000) + secret))
    monkeypatch.setattr(secret_scan, "PIECE", 5000)
    monkeypatch.setattr(secret_scan, "OVERLAP", 100)
    monkeypatch.setattr(secret_scan, "STEP", 300)
    for data in (b"- " * 2490 + secret + b"- " * 9000, b"- " * 30000 + secret, b"- " * 2000 + inner + b" -" * 5000):
        half = len(data) // 2
        for packed in (gzip.compress(data), gzip.compress(data[:half]) + gzip.compress(data[half:]), zlib.compress(data),
                       zstandard.compress(data), zstandard.compress(data[:half]) + zstandard.compress(data[half:])):
            token = base64.b64encode(packed).decode()
            # parts that compression left as they were may be reported as well
            assert token in hidden(f"see {token}")


def test_long_chains_of_escaped_escapes_are_one_step():
    # made-up secrets behind an address that was escaped again at every redirect
    import resource
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    for opener, link, sign in (("%", "25", "3D"), ("\\", "u005c", "u003d"), ("&", "amp;", "#61;"), ("%", "26#37;", "3D")):
        text = f"x token{opener}{link * 200_000}{sign}abcdefghijkl x"
        assert [s for s in hidden(text) if s.startswith("token")] == [text[2:-2]]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 600_000


@pytest.mark.parametrize("text", [
    "&quot;token&quot;: &quot;abcdefghijkl&quot;", "q=1&token+%3D+abcdefghijkl", r"token\u{3D}abcdefghijkl",
    base64.b64encode(bz2.compress(b"token=abcdefghijkl")).decode(),
    base64.b64encode(lzma.compress(b"token=abcdefghijkl")).decode()])
def test_more_layers(text):
    # made-up credentials
    assert hidden(text)


def test_a_secret_after_many_unpacked_bytes():
    # made-up credentials
    token = base64.b64encode(gzip.compress(bytes(17 << 20) + b" token=abcdefghijkl")).decode()
    assert hidden(f"see {token}") == [token]


def test_classifiers_on_documents_they_have_not_seen(spark, empty):
    rows = []
    for i in range(240):
        bad = i % 3 == 0
        words = RNG.choice(["the", "and", "thing", "with"] if i % 2 else ["der", "und", "nicht", "schön"], 60)
        rows.append((i, " ".join(w + "%%%" if bad else w for w in words), "en" if i % 2 else "de", "s", int(not bad)))
    rows += [(1000, None, "en", "s", 0), (1001, "\u00bd \u00b2 \u2167 7_", "en", "s", 0)]
    made = spark.createDataFrame(rows, SCHEMA)
    learn = F.col("doc_id") % 5 != 0
    scored = quality_classifier.score(made, made.select("doc_id", F.col("n_words").alias("label")), learn)
    guess = {r.doc_id: r.predicted for r in scored.collect()}
    assert np.mean([guess[i] == good for i, _, _, _, good in rows if i % 5 == 0 and i < 1000]) > 0.95
    langs = {r.doc_id: r.lang_pred for r in language_id.identify(made, learn).collect()}
    assert all(langs[i] == lang for i, _, lang, *_ in rows if i < 1000) and langs[1000] == langs[1001] == "und"
    assert quality_classifier.score(empty, made.select("doc_id", F.lit(1).alias("label")), learn).count() == 0
    assert language_id.identify(empty, learn).count() == 0


def test_a_rare_language_is_learnt_from_a_small_sample(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE", 20)
    words = {"en": ["the", "and", "thing", "with"], "fr": ["et", "avec", "chose", "qui"]}
    rows = [(i, " ".join(RNG.choice(words[lang], 40)), lang, "s", 0)
            for i, lang in enumerate(["en"] * 2000 + ["fr"] * 12)]
    got = language_id.identify(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {i: lang for i, _, lang, *_ in rows}


def test_digest_of_a_text_is_that_of_its_bytes(docs):
    row = near_duplicates.classify(docs.where("doc_id = 8")).first()
    assert row.node == hashlib.md5(LONG.encode()).digest()


def test_a_filter_passes_all_its_keys_and_few_others(spark):
    keys = spark.range(0, 30_000, 3).select(F.md5(F.col("id").cast("string")).alias("key"))
    passes = tables.sieve(keys)
    others = spark.range(1, 30_000, 3).select(F.md5(F.col("id").cast("string")).alias("key"))
    assert keys.where(passes(F.col("key"))).count() == 10_000
    assert others.where(passes(F.col("key"))).count() < 1_000
    assert others.where(tables.sieve(keys.limit(0))(F.col("key"))).count() == 0
