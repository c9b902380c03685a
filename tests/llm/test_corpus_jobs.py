"""Corpus jobs against brute force and round trips on small made-up rows, odd ones included."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalspark.llm import byte_pairs, credentials, decontamination, host_rules, language_model, near_duplicates, queries, site_quality, token_lengths, training_order, web_archives

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def invented(seed, pieces, n=200, longest=40):
    """Made-up texts, with null, empty and blank ones."""
    rnd = random.Random(seed)
    return [None, "", " \n"] + ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, longest))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, f"host{i % 3}", "x") for i, t in enumerate(texts)], "doc_id long, text string, source string, n_words string")


def empty(spark):
    return frame(spark, []).limit(0)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def tiktoken_encoding(path):
    import tiktoken

    ranks = {token: i for i, token in enumerate(byte_pairs.read_ranks(path))}
    return tiktoken.Encoding("own", pat_str=token_lengths.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_encoding_agrees_with_tiktoken_and_decodes(spark, vocabulary):
    texts = invented(1, ["a", "The", "'s", "'ve", "'", " ", "  ", "\n", "\t", "\x85", "\xa0", "é", "漢", "12", "²", ".", "😀", "́", "\x1c"]) + ["x" * 3000]
    own = tiktoken_encoding(vocabulary)
    rows = byte_pairs.decode(byte_pairs.encode(frame(spark, texts), vocabulary, decoded="at_once"), vocabulary).collect()
    assert len(rows) == len(texts)
    assert all(r.at_once == r.decoded for r in rows)
    for r in rows:
        assert r.token_ids == own.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    assert byte_pairs.encode(empty(spark), vocabulary).collect() == []


def test_context_totals_agree_with_every_length(spark):
    lengths = [0, 0, 1, 3, 3, 3, 1023, 1024, 5000]
    rows = token_lengths.context_totals(spark.createDataFrame([(n,) for n in [*lengths, None]], "length long")).collect()
    assert {r.length for r in rows} == set(lengths)
    for r in rows:
        assert r.n_docs == lengths.count(r.length)
        assert r.n_fitting == sum(n <= r.length for n in lengths)
        assert r.kept_tokens == sum(min(n, r.length) for n in lengths)
        assert r.kept_tokens + r.cut_tokens == sum(lengths)


def test_contexts_of_any_length(spark):
    lengths = [0, 3, 3, 10, 500]
    totals = token_lengths.context_totals(spark.createDataFrame([(n,) for n in lengths], "length long"))
    limits = [0, 1, 3, 9, 11, 4096]
    rows = token_lengths.at_limits(totals, limits).collect()
    assert [tuple(r) for r in rows] == [(k, sum(n <= k for n in lengths), sum(min(n, k) for n in lengths)) for k in limits]
    assert [tuple(r) for r in token_lengths.at_limits(totals.limit(0), [7]).collect()] == [(7, 0, 0)]


def test_long_white_space_is_encoded(spark, vocabulary):
    texts = [" " * 1_600_000 + "x", "a" + "\n" * 100_000, "a" + "\t " * 60_000 + "b"]
    found = sorted(r.length for r in token_lengths.encoded_lengths(frame(spark, texts), vocabulary).collect())
    assert found == sorted(len(r.token_ids) for r in byte_pairs.encode(frame(spark, texts), vocabulary).collect())
    assert token_lengths.encoded_lengths(empty(spark), vocabulary).collect() == []


def test_long_runs_of_two_letters_are_told_apart(spark, vocabulary):
    letters = ["ab"[i.bit_count() % 2] for i in range(1 << 12)]  # a sequence that clashes in hashes of powers
    texts = ["".join(letters[:n]) for n in (1024, 4096)]
    texts += [t.translate(str.maketrans("ab", "ba")) for t in texts]
    own = tiktoken_encoding(vocabulary)
    assert {r.text: r.token_ids for r in byte_pairs.encode(frame(spark, texts), vocabulary).collect()} == {t: own.encode_ordinary(t) for t in texts}


def test_encoded_lengths(spark, vocabulary):
    texts = invented(2, ["word ", "é", "\n"], 20)
    own = tiktoken_encoding(vocabulary)
    found = sorted(r.length for r in token_lengths.encoded_lengths(frame(spark, texts), vocabulary).collect())
    assert found == sorted(len(own.encode_ordinary(t or "")) for t in texts)


# The credentials below are made up for the test.
SECRETS = ["password", "Token=", "secret: ", "a" * 9, "AKIA" + "X" * 12, "AKIA", "0123456789abcdef" * 2, "é😀", "\n", " ", "x y ", " api_key='", "'", ":", "token:", "\x85"]


def test_strong_spans_agree_with_plain_search(spark):
    either = "".join
    names = "|".join(either(f"[{c}{c.upper()}]" for c in w) for w in ("password", "passwd", "secret", "token")) + "|[aA][pP][iI]_?[kK][eE][yY]"
    assign = re.compile(rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for r in credentials.find_credentials(frame(spark, invented(3, SECRETS))).select("text", credentials.described(F.col("strong_spans")).alias("found")).collect():
        text = r.text or ""
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert r.found == ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans))


def test_weak_candidates_need_their_counterpart(spark):
    key, access, far = "aB3/" * 10, "AKIA" + "Q" * 12, "- " * 200
    texts = [f"{access} {key} end", f"only {key} end", f"{access} {far}{key} end", f"see https://db.example {far}", f"see https://db.example token=abcdefgh1 {key}"]
    rows = {r.doc_id: r for r in credentials.find_credentials(frame(spark, texts)).withColumn("red", credentials.redacted(F.col("text"), F.col("spans"))).collect()}
    assert [[s.kind for s in rows[i].spans] for i in range(5)] == [["access", "key"], [], ["access"], [], ["endpoint", "assign"]]
    assert rows[0].red == "[secret] [secret] end" and rows[1].red == texts[1]


def test_parts_of_an_address_do_not_complete_it(spark):
    checksum = "0123456789abcdef" * 2  # Made up, like the token.
    texts = [f"https://img.example/{checksum}.png", f"https://img.example/{checksum}.png token=abcdefgh1", f"https://img.example/token=abcdefgh1 {checksum[:8]}"]
    rows = {r.doc_id: r for r in credentials.find_credentials(frame(spark, texts)).withColumn("red", credentials.redacted(F.col("text"), F.col("spans"))).collect()}
    assert [[s.kind for s in rows[i].spans] for i in range(3)] == [["hex"], ["endpoint", "hex", "assign"], ["endpoint", "assign"]]
    assert rows[1].red == "[secret] [secret]" and rows[2].red == f"[secret] {checksum[:8]}"


def test_texts_full_of_findings(spark):
    sums = [hashlib.md5(str(i).encode()).hexdigest() for i in range(20_000)]
    text = "é".join(f" {s}  file{i}\n" for i, s in enumerate(sums))
    (row,) = credentials.find_credentials(frame(spark, [text])).withColumn("red", credentials.redacted(F.col("text"), F.col("spans"))).collect()
    assert [(s.start, s.end) for s in row.spans] == [m.span() for m in re.finditer("[0-9a-f]{32}", text)]
    assert row.red == re.sub("[0-9a-f]{32}", "[secret]", text)


def test_usual_forms_of_keys_and_addresses_are_found(spark):
    # Made-up credentials.
    key, access = "aB3/" * 10, "AKIA" + "Q" * 12
    texts = [f"aws_access_key_id={access}\naws_secret_access_key={key}\n", f"{access} {key}= end"]
    texts += [f"{scheme}://db.example token=abcdefgh1" for scheme in ("postgresql", "postgres", "mongodb+srv", "rediss", "amqps")]
    rows = {r.doc_id: r for r in credentials.find_credentials(frame(spark, texts)).withColumn("red", credentials.redacted(F.col("text"), F.col("spans"))).collect()}
    assert rows[0].red == "aws_access_key_id=[secret]\naws_secret_access_key=[secret]\n"
    assert [s.kind for s in rows[1].spans] == ["access"]
    assert {rows[i].red for i in range(2, len(texts))} == {"[secret] [secret]"}


def test_scope_is_the_gap_between_the_parts(spark):
    # Made-up credentials, some longer than a scope.
    token, address = "token=" + "aZ9." * 150, "https://db.example/" + "p" * 700
    texts, linked = [], []
    for gap in (1, credentials.SCOPE, credentials.SCOPE + 1):
        for a, b in ((token, address), (address, token)):
            texts.append(a + " " * gap + b)
            linked.append(gap <= credentials.SCOPE)
    far = " " * (credentials.SCOPE + 1)
    texts.append(token + far + address + far + token)
    linked.append(False)
    rows = {r.doc_id: r.spans for r in credentials.find_credentials(frame(spark, texts)).collect()}
    assert [any(s.kind == "endpoint" for s in rows[i]) for i in range(len(texts))] == linked


def test_host_rules_agree_with_plain_counts(spark):
    texts = invented(4, ["a ", "b ", "c", "\n", "#", "|", " é ", "\x85", "\t"]) + ["one two three four " * 20, " ".join(f"w{i}" for i in range(60))]
    rows = host_rules.judge(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        words = SPACED.findall(text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r.base_failed and r.kept)
    assert host_rules.judge(empty(spark)).collect() == []


@pytest.mark.parametrize("block_chars", [1 << 24, 40])
def test_passages_agree_with_plain_search(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    texts, items = invented(5, ["a ", "B ", "c, ", "é ", "x1 "], 40, 25), invented(6, ["a ", "b ", "c ", "é "], 6, 8)
    table = spark.createDataFrame([(i % 7, t) for i, t in enumerate(items)], "item_id long, text string")
    phrases = defaultdict(set)
    for i, item in enumerate(items):
        words = ALPHANUMERIC.findall(lower(item))
        n = min(3, len(words))
        phrases[str(i % 7)] |= {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()
    for r in decontamination.mark_passages(frame(spark, texts), table, window=3).withColumn("n_hit", decontamination.n_hit()).collect():
        words = ALPHANUMERIC.findall(lower(r.text))
        hit, found = set(), set()
        for item, own in phrases.items():
            for p in own:
                for i in range(len(words) - len(p) + 1):
                    if tuple(words[i : i + len(p)]) == p:
                        hit |= set(range(i, i + len(p)))
                        found.add(item)
        assert (r.n_words, r.n_hit, sorted(r.hit_items)) == (len(words), len(hit), sorted(found))


@pytest.mark.parametrize("block_chars", [1 << 20, 300])
def test_duplicate_classes_agree_with_all_pairs(spark, monkeypatch, block_chars):
    monkeypatch.setattr(near_duplicates, "BLOCK_CHARS", block_chars)
    rnd = random.Random(7)
    texts = [None, "", "a b", "a  b", "A b", "***"]
    for _ in range(30):
        base = [f"w{rnd.randrange(3000)}" for _ in range(rnd.randint(5, 150))]
        for _ in range(rnd.randint(1, 8)):
            copy = list(base)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = f"w{rnd.randrange(3000)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = SPACED.findall(lower(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root, links = list(range(len(texts))), Counter()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a == b or len(a & b) >= 0.8 * len(a | b) > 0:
                links.update((i, j))
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()}
    assert found == {i: (root[i], links[i]) for i in range(len(texts))}


def test_model_counts_agree_and_beat_single_words(spark):
    rnd = random.Random(8)
    follows = {w: rnd.sample(range(40), 3) for w in range(40)}
    texts = [None, "", "Ab\x85 ab"]
    for _ in range(150):
        word, out = rnd.randrange(40), []
        for _ in range(60):
            out.append(f"W{word}")
            word = rnd.choice(follows[word])
        texts.append(" ".join(out))
    train = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    counts = Counter()
    tokens = {i: [*SPACED.findall(lower(t)), None] for i, t in enumerate(texts)}
    for i, own in tokens.items():
        if zlib.crc32(str(i).encode()) % 7 != 2:
            counts.update(own)
    n, v = counts.total(), len(counts)
    rows = language_model.score(frame(spark, texts), train).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
    held_out = [r for r in rows if zlib.crc32(str(r.doc_id).encode()) % 7 == 2]
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)


def test_likelihood_does_not_depend_on_the_number_of_partitions(spark, monkeypatch):
    # Made-up texts, one of them null, one empty and one very long.
    texts = [f"the cat {i % 7} sat on mat {i}" for i in range(60)] + [None, "", "so it goes " * 20_000]
    train = F.col("doc_id") % 3 != 0
    few = {r.doc_id: r for r in language_model.score(frame(spark, texts), train).collect()}
    monkeypatch.setattr(language_model, "PARTITION_CHARS", 10_000)
    many = {r.doc_id: r for r in language_model.score(frame(spark, texts), train).collect()}
    assert few.keys() == many.keys() and len(few) == len(texts)
    for key, row in few.items():
        assert row[:4] == many[key][:4] and np.allclose(row[4:], many[key][4:], rtol=1e-9)


@pytest.mark.parametrize("frequent", [3, 1000])
def test_scores_equal_a_plain_word_pair_model(spark, monkeypatch, frequent):
    # Made-up weights stand in for the learned ones, so that plain counts give the whole score.
    weights = np.array([[0.5 + k / 100, 0.3 - k / 200, 0.2 - k / 200] for k in range(language_model.LEVELS)])
    monkeypatch.setattr(language_model, "learn", lambda *_: weights)
    rnd = random.Random(4)
    texts = [None, "", "  ", "the", *(" ".join(rnd.choices(["the", "of", "a", *map(str, range(30))], [20, 20, 9, *[1] * 30], k=rnd.randrange(70))) for _ in range(50))]
    texts += [texts[9]] * 3
    single, pairs, before = Counter(), Counter(), Counter()
    tokens = [[*SPACED.findall(lower(t)), None] for t in texts]
    for own in tokens[::2]:
        single.update(own)
        pairs.update(zip([0, *own], own))
        before.update([0, *own[:-1]])
    n, distinct = single.total(), len(single)
    for r in language_model.score(frame(spark, texts), F.col("doc_id") % 2 == 0, frequent=frequent).collect():
        expected, own = 0, tokens[r.doc_id]
        for a, b in zip([0, *own], own):
            w = weights[int(math.log2(max(before[a], 1)))]
            expected += math.log10(w[0] * pairs[a, b] / max(before[a], 1) + w[1] * single[b] / n + w[2] / (distinct + 1))
        assert r.score == pytest.approx(expected)


def test_scores_do_not_depend_on_the_number_of_frequent_words(spark):
    texts = invented(12, [f"w{i} " for i in range(60)], 80, 60)
    train = F.col("doc_id") % 5 != 2
    few, all_words = ({r.doc_id: r for r in language_model.score(frame(spark, texts), train, frequent=n).collect()} for n in (4, 1000))
    assert len(few) == len(all_words) == len(texts)
    for i, r in few.items():
        assert tuple(r) == pytest.approx(tuple(all_words[i]))


def written(rows, stride):
    """Each document's bytes, read back from the shards."""
    found = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: r.start):
        record, offset = divmod(r.position, stride)
        data = training_order.read_slots(r.path, record * stride, 1, stride).tobytes()[offset : offset + r.length]
        assert r.start == len(found[r.doc_id]) and len(data) == r.length
        found[r.doc_id] += data
    return found


@pytest.mark.parametrize("writers", [training_order.WRITERS, 3])
def test_training_order_is_a_permutation_that_reads_back(spark, tmp_path, monkeypatch, writers):
    monkeypatch.setattr(training_order, "WRITERS", writers)
    monkeypatch.setattr(training_order, "DEALT_BYTES", 500)
    for n in (1, 2, 3, 17, 4097):
        assert sorted(training_order.permuted(np.arange(n), n, 5)) == list(range(n))
    texts = [*invented(9, ["abc", "é"], 50, 400), "ab" * 9000]
    docs = frame(spark, texts).select("doc_id", F.col("text").cast("binary").alias("tokens")).repartition(3, "doc_id")
    rows = training_order.write_in_order(docs, str(tmp_path), stride=64, shard_bytes=640).collect()
    slots = {r.slot for r in rows}
    assert slots == set(range(len(slots))) and len(slots) < sum(len((t or "").encode()) + 2 for t in texts) / 64 + 4
    found = written(rows, 64)
    assert {i: found[i] for i in range(len(texts))} == {i: (t or "").encode() + training_order.END for i, t in enumerate(texts)}


def test_repeated_rows_and_empty_tables_in_training_order(spark, tmp_path):
    docs = spark.createDataFrame([(1, b"ab"), (1, b"ab"), (None, None)], "doc_id long, tokens binary")
    rows = training_order.write_in_order(docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.start, r.length) for r in rows) == [(0, 0, 2), (1, 0, 4), (1, 0, 4)]
    assert training_order.write_in_order(docs.limit(0), str(tmp_path)).collect() == []


def test_shards_hold_token_ids_of_the_vocabulary(spark, vocabulary, tmp_path):
    texts = invented(11, ["The ", "word", "é", "漢", "😀", "\n"], 40, 900)
    frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    own, found = tiktoken_encoding(vocabulary), written(queries.shuffled_sequences(spark, str(tmp_path)).collect(), training_order.STRIDE)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i], "<u2").tolist() == [*own.encode_ordinary(text or ""), 0xFFFF]


def test_archives_read_back_with_revisits(spark, tmp_path):
    pages = [(i, f"http://x/{i}\n é", ["é" * 600, None, "short", f"{i}" * 1500][i % 4]) for i in range(24)]
    paths = web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    rows = {r.record_id: r for r in web_archives.read_records(web_archives.locate_records(paths)).collect()}
    for i, _, html in pages:
        r, payload = rows[f"<urn:page:{i}>"], (html or "").encode()
        shared = i % 4 == 0 and i != 20
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:20>") if shared else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), f"sha1:{hashlib.sha1(payload).hexdigest()}")
        assert shared or bytes(r.payload) == payload


def test_wide_zip_directories(tmp_path, monkeypatch):
    import zipfile

    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    (tmp_path / "wide.zip").write_bytes(web_archives.archive([("http://x", b"record one"), ("http://y", b"record two")]))
    system, name = web_archives.place(str(tmp_path / "wide.zip"))
    with system.open_input_file(name) as file:
        at, n = web_archives.members(file)[web_archives.RECORDS]
        assert file.read_at(n, at) == b"record onerecord two"


def test_classifier_on_held_out_documents(spark):
    rnd = random.Random(10)
    words, rude = [f"w{i}" for i in range(500)], ["scum", "trash", "idiot"]
    rows, labels = [], []
    for i in range(900):
        bad = i % 5 == 0
        text = " ".join(rnd.choice(rude if bad and rnd.random() < 0.1 else words) for _ in range(80))
        rows.append((i, text, f"host{i % 4}", "en"))
        labels.append((i, 1, int(bad)))
    docs = spark.createDataFrame([*rows, (900, None, None, None)], "doc_id long, text string, source string, lang string")
    table = spark.createDataFrame(labels[:500], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in site_quality.judge(docs, table).collect()}
    assert len(kept) == 901
    assert sum(kept[i] == (i % 5 > 0) for i in range(500, 900)) >= 390
    assert all(r.kept for r in site_quality.judge(docs, table.limit(0)).collect() if r.doc_id < 900)


def test_rates_and_posterior_agree_with_plain_code(spark):
    rnd = random.Random(13)
    texts = [(i, rnd.choice(["# | # |", "one two three four five six seven "]) * rnd.randint(1, 30), f"host{i % 7}", rnd.choice(["en", "fr", None])) for i in range(300)]
    texts += [texts[0], (300, None, None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int("#" not in t), 0) for i, t, _, _ in texts[:150]], "doc_id long, quality int, toxic int")
    rows = site_quality.judge(docs, labels).collect()
    assert len(rows) == len(texts)

    def strength(groups):
        """From each group's junk, documents and the rate above it."""
        beyond = sum(n * (j / n - m) ** 2 for j, n, m in groups) - sum(m * (1 - m) for _, _, m in groups)
        total = sum(n for _, n, _ in groups)
        return min(total, max(1, sum(n * m * (1 - m) for _, n, m in groups) / beyond - 1)) if beyond > 0 else total

    sites, sections = defaultdict(list), defaultdict(list)
    for r in rows:
        sites[r.source].append(r.junk_probability)
        sections[r.source, r.lang].append(r.junk_probability)
    overall = sum(r.junk_probability for r in rows) / len(rows)
    of_sites = strength([(sum(p), len(p), overall) for p in sites.values()])
    above = {site: (sum(p) + of_sites * overall) / (len(p) + of_sites) for site, p in sites.items()}
    of_sections = strength([(sum(p), len(p), above[site]) for (site, _), p in sections.items()])
    odds = lambda p: math.log(p / (1 - p))
    for r in rows:
        site, section = sites[r.source], sections[r.source, r.lang]
        site_rate = (sum(site) - r.junk_probability + of_sites * overall) / (len(site) - 1 + of_sites)
        section_rate = (sum(section) - r.junk_probability + of_sections * site_rate) / (len(section) - 1 + of_sections)
        shift = max(-site_quality.MAX_SHIFT, min(site_quality.MAX_SHIFT, odds(section_rate) - odds(overall)))
        posterior = 1 / (1 + math.exp(-odds(r.junk_probability) - shift))
        assert (r.site_rate, r.section_rate, r.posterior) == pytest.approx((site_rate, section_rate, posterior), rel=1e-6)
        assert r.kept == (r.posterior < 0.5)
    assert site_quality.judge(docs.limit(0), labels).collect() == []


def test_documents_of_a_failing_host_go(spark):
    good, short = " ".join(f"w{i}" for i in range(60)), "too short"
    rows = [(i, good if i % 10 == 0 else short, "bad") for i in range(200)] + [(1000 + i, good, f"host{i % 5}") for i in range(400)]
    found = {r.doc_id: r for r in host_rules.judge(spark.createDataFrame([*rows, (2000, good * 5000, "host1")], "doc_id long, text string, source string")).collect()}
    assert not found[0].base_failed and not found[0].kept and found[1].base_failed
    assert found[1000].kept and len(found) == len(rows) + 1
