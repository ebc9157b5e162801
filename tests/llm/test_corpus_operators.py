"""The corpus operators against brute force, round trips and held-out texts, on small made-up rows with odd ones among them."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from tradestar.llm import (
    components, lm_scoring, mixing, nearest, packing, quality_model, quality_rules, simhash, token_files, tokenizing, toxicity, warc,
)
from tradestar.llm.binary_files import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size long, score double"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    pick = lambda: "".join(rng.choice(["ba", "ne", "ti", "lo", "ru", "sha", "en", "or"]) for _ in range(rng.randint(1, 4)))
    return " ".join(pick() + rng.choice([""] * 8 + [",", "."]) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: prose, copies, and texts that are null, empty, blank, long, or full of odd white space."""
    out = [(i, prose(i % 30, 20 + 7 * (i % 30)), f"s{i % 4}" if i % 9 else None, None, None) for i in range(1, 41)]
    odd = [None, "", " \n\t ", "one", "a  b\n\nc\td ", " x　y z", "WORD " * 900, prose(77, 5000), "it's\n é ñ <|endoftext|>"]
    out += [(100 + i, text, "s1", 5, 0.5) for i, text in enumerate(odd)]
    return out + [out[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ids(rows) -> dict[int, list[int]]:
    plain = Tokenizer.from_file(tokenizing.default_tokenizer())
    return {r[0]: plain.encode(r[1] or "", add_special_tokens=False).ids for r in rows}


def crc(tokens: list[int]) -> int:
    return zlib.crc32(np.array(tokens, dtype="<u4").tobytes())


def test_texts_with_nul_characters_keep_all_their_ids():
    # Made-up texts with NUL characters at the start, within and at the end of words.
    texts = ["red \0blue", "\0red blue", "red\0 blue", "red \0", "\0", "red blue"]
    # A special token within, before and after other text.
    texts += ["red<|endoftext|>blue", " <|endoftext|> red", "red <|endoftext|>"]
    path = tokenizing.default_tokenizer()
    plain = Tokenizer.from_file(path)
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in tokenizing.TextEncoder(path).encode([t.encode() for t in texts])] == expected


def test_forgotten_pieces_are_encoded_anew(rows, ids):
    encode = tokenizing.TextEncoder(tokenizing.default_tokenizer(), remembered=40)
    for _ in range(2):
        for r in rows:
            assert np.frombuffer(encode.encode([(r[1] or "").encode()])[0], "<u4").tolist() == ids[r[0]]
            encode.encode([b"red blue red"])
    assert len(encode.pieces) < 3000 and " red" not in encode.pieces and "red" in encode.pieces


def test_a_word_is_encoded_once_whatever_punctuation_closes_it():
    # Made-up texts with punctuation, contractions, line breaks, other scripts and odd white space.
    texts = ["red, red. red!? (red) red's, dogs', 'red' re-d,", "Red.\nred,\nred", "caf\u00e9, \u7ea2, red\u00a0, \u00a0red, 12, 1,2.", "a  b,", "", " ", "\n", ",", " red,\tred."]
    path = tokenizing.default_tokenizer()
    plain = Tokenizer.from_file(path)
    encode = tokenizing.TextEncoder(path)
    for _ in range(2):
        found = [np.frombuffer(x, "<u4").tolist() for x in encode.encode([t.encode() for t in texts])]
        assert found == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert "red" in encode.pieces and not {"red,", "red.", "red!?"} & encode.pieces


def test_slices_hold_every_text_once(monkeypatch):
    monkeypatch.setattr(tokenizing, "BYTES_AT_ONCE", 5)
    texts = [b"ab", None, b"abc", b"", b"a text longer than a slice", b"a", None]
    batch = pa.RecordBatch.from_arrays([pa.array(range(7)), pa.array(texts, pa.binary())], names=["doc_id", "text"])
    assert [s.column(0).to_pylist() for s in tokenizing.text_slices(batch)] == [[0, 1, 2, 3], [4], [5, 6]]
    assert list(tokenizing.text_slices(batch.slice(0, 0))) == []


def test_packing_places_every_token_once(docs, empty, rows, ids):
    found = packing.pack_documents(docs, capacity=512).collect()
    by_doc, by_sequence = Counter(), {}
    for r in found:
        own = ids[r["doc_id"]] + [0]
        assert r["ids_crc32"] == crc(own[r["start"] : r["start"] + r["length"]])
        assert r["length"] == 512 or r["piece"] == 0
        by_doc[r["doc_id"]] += r["length"]
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert by_doc == {i: (len(t) + 1) * sum(r[0] == i for r in rows) for i, t in ids.items()}
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert len(by_sequence) <= -(-sum(by_doc.values()) // 512) + 1
    assert packing.pack_documents(empty).count() == 0


def test_fullest_combination_equals_exhaustive_search():
    rng = random.Random(4)
    for _ in range(60):
        counts = {rng.randint(1, 40): rng.randint(1, 3) for _ in range(5)}
        sums = {0}
        for n, c in counts.items():
            sums = {s + n * k for s in sums for k in range(c + 1)}
        chosen = packing.fullest_combination(counts, 60)
        assert all(k <= counts[n] for n, k in chosen.items())
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= 60)


def test_token_files_give_back_all_documents(spark, docs, empty, rows, ids):
    path = scratch_path(spark, "files")
    token_files.write_token_files(docs, path, tokens_per_file=4000, tokens_per_block=1500)
    found = sorted((r["start"], r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in token_files.read_token_index(spark, path).collect())
    start, expected = 0, []
    for i in sorted(r[0] for r in rows):
        expected.append((start, i, len(ids[i]) + 1, crc(ids[i] + [2])))
        start += len(ids[i]) + 1
    assert found == expected
    path = scratch_path(spark, "files")
    token_files.write_token_files(empty, path)
    assert token_files.read_token_index(spark, path).count() == 0


def test_codes_of_every_size_survive_and_damage_is_noticed():
    codes = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1] * 3, dtype=np.uint32)
    control, data = token_files.pack_codes(codes)
    assert (token_files.unpack_codes(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), len(codes)) == codes).all()
    with pytest.raises(ValueError):
        token_files.unpack_codes(np.frombuffer(control, np.uint8), np.frombuffer(data[:-1], np.uint8), len(codes))


def test_archives_keep_equal_pages_once(spark):
    pages = [(5, "http://a b/", "<p>x"), (3, None, "<p>x"), (9, "http://é/\n", None), (-2, "u", ""), (7, "u", "y" * 100_000), (None, "u", "<p>x"), (8, "u", "\r\n\r\nz")]
    path = scratch_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(pages)
    first = {None: 3, 5: 3, 9: -2}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (found[page]["payload_bytes"], found[page]["payload_digest"]) == (len(payload), warc.sha1_base32(payload))
        assert (found[page]["record_type"], found[page]["refers_to"]) == (("revisit", first[page]) if page in first else ("response", None))
    path = scratch_path(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_a_damaged_record_is_refused():
    record = warc.encode_record(1, "u", b"payload", None, False, "2024-01-01T00:00:00Z")
    assert warc.decode_record(record).payload == b"payload"
    for bad in (record.replace(b"payload", b"paxload"), record[:-1], record.replace(b"WARC-Date", b"Date"), b"x" + record):
        with pytest.raises(ValueError):
            warc.decode_record(bad)


def test_simhash_groups_equal_all_pairs(docs, empty, rows):
    def slow(text: str | None) -> int:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: slow(r[1]) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    found = simhash.simhash_groups(docs).collect()
    assert len(found) == len(rows)
    assert all((int(r["fingerprint"], 16), r["component_id"]) == (prints[r["doc_id"]], group[r["doc_id"]]) for r in found)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))
    assert simhash.simhash_groups(empty).count() == 0


def test_rows_without_an_id_of_their_own_are_not_lost(spark):
    texts = [(None, prose(1, 90)), (None, prose(2, 90)), (None, prose(2, 90)), (3, prose(3, 90)), (3, prose(4, 90)), (None, prose(3, 90)), (0, prose(5, 90))]
    kept = simhash.keep_one_per_group(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter({t: 1 for t in texts if t != texts[5]})


def test_trie_join_connects_what_all_pairs_connect():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 63, 80).astype(np.uint64)
    for _ in range(3):
        prints = np.concatenate([prints, prints[:60] ^ (np.uint64(1) << rng.integers(0, 64, 60).astype(np.uint64))])

    def groups(links):
        root = {int(p): int(p) for p in prints}
        for _ in range(len(prints)):
            changed = False
            for a, b in links:
                low = min(root[a], root[b])
                changed |= root[a] != low or root[b] != low
                root[a] = root[b] = low
            if not changed:
                return root

    pairs = [(int(a), int(b)) for a in prints for b in prints if a < b and int(a ^ b).bit_count() <= 3]
    assert groups(simhash.trie_links(np.zeros(len(prints), int), prints, 3)) == groups(pairs)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (3, 2)]
    found = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {100 + i: 100 for i in range(30)}


def test_quality_measures_and_verdicts(spark, docs, empty, rows):
    judged = quality_rules.judge_quality(docs)
    assert judged.count() == len(rows) and set(docs.columns) <= set(judged.columns)
    for r in judged.collect():
        words = WORD.findall(r["text"] or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert r["base_failed"] == (len(words) < 10 or 5 * len(covered) > len(words))
    # Made-up junk among prose: marks behind every word.
    texts = [(i, prose(i, 60)) for i in range(200)] + [(i, " ".join(w + "###" for w in prose(i, 60).split())) for i in range(200, 220)]
    kept = quality_rules.keep_good(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(200))
    assert quality_rules.judge_quality(empty).count() == 0


def test_mix_meets_its_targets(spark, docs, empty):
    texts = [(i, prose(i, 10 + i % 50), "abcd"[i % 4] if i % 40 else None) for i in range(800)]
    table = spark.createDataFrame(texts, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix_sources(table.repartition(5)).collect()))
    sizes = Counter()
    for r in mixed:
        assert r["taken"] == r["times"] * r["size"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
    targets = mixing.target_sizes(sizes)
    assert sum(targets.values()) == sum(sizes.values()) and all(t <= 3 * sizes[s] for s, t in targets.items())
    for source, target in targets.items():
        assert abs(sum(r["taken"] for r in mixed if r["source"] == source) - target) < 0.02 * target + 10
    repeated = mixing.repeat_documents(docs)
    assert repeated.columns == docs.columns
    assert repeated.count() == sum(r["times"] for r in mixing.mix_sources(docs).collect())
    assert mixing.mix_sources(empty).count() == 0


def test_mix_leaves_out_no_document_that_fits(spark, monkeypatch):
    # Made-up sources of short texts with very long ones among them.
    texts = [(i, "w " * (20_000 if i % 150 == 7 else 5 + i * 37 % 60), "abc"[i % 3]) for i in range(900)]
    table = spark.createDataFrame(texts, "doc_id long, text string, source string").cache()
    for seed, at_once in ((1, 10_000), (2, 10_000), (3, 5)):
        monkeypatch.setattr(mixing, "SORTED_AT_ONCE", at_once)
        mixed = mixing.mix_sources(table, seed=seed).collect()
        for source in "abc":
            own = [r for r in mixed if r["source"] == source]
            gap = own[0]["target"] - sum(r["taken"] for r in own)
            epochs = own[0]["target"] // own[0]["source_size"]
            assert gap >= 0 and all(r["size"] > gap for r in own if r["times"] == epochs)


def test_string_kernel_finds_unseen_forms(spark, docs, empty):
    # Made-up insults: two stems with changing ends, never the same end in training and test.
    ends = [a + b for a in ("ka", "po", "mi", "du", "fe", "ga", "hi", "ju") for b in ("", "st", "m", "lek", "or")]
    toxic = lambda i, part: prose(i, 60) + " " + " ".join(f"{stem}{ends[i * 7 % 20 + 20 * part]}" for stem in ("krutz", "vlimp", "krutz"))
    sample = [(toxic(i, 0).encode(), 1) for i in range(40)] + [(prose(1000 + i, 60).encode(), 0) for i in range(160)]
    model = toxicity.fit_toxicity(sample)
    tests = [(i, toxic(500 + i, 1)) for i in range(20)] + [(100 + i, prose(3000 + i, 60)) for i in range(60)]
    scored = toxicity.score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()
    assert np.mean([(r["score"] >= 0.3) == (r["doc_id"] < 100) for r in scored]) > 0.9
    gapped = model.words([toxicity.letters(w) for w in (b"k-r-u-t-z-k-a", b"kruxtzka", b"krruutzka")])
    assert gapped.min() > model.words(sorted({toxicity.letters(w) for w in prose(5, 2000).encode().split()})).max()
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert toxicity.score_toxicity(empty, model).count() == 0
    assert toxicity.fit_toxicity([]).probability(np.zeros((1, toxicity.TOP)))[0] < 0.3


def test_convolution_finds_damage_anywhere(spark, docs, empty):
    damaged = lambda i: prose(i, 80) + " " + " ".join(w + "%%%" for w in prose(i + 1, 30).split()) + " " + prose(i + 2, 80)
    sample = [(prose(i, 150).encode(), 1) for i in range(60)] + [(damaged(i).encode(), 0) for i in range(60)]
    model = quality_model.fit_quality(sample)
    right = [quality_model.probability(model, prose(900 + i, 150).encode()) > 0.5 for i in range(30)]
    right += [quality_model.probability(model, damaged(900 + i).encode()) < 0.5 for i in range(30)]
    assert np.mean(right) > 0.9
    scores = [r["score"] for r in quality_model.score_quality(docs, model).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert quality_model.score_quality(empty, model).count() == 0


def test_losses_follow_exact_counts_of_all_words_and_pairs(spark, monkeypatch):
    # Made-up texts with 70,000 different words, each used twice, in several chunks.
    monkeypatch.setattr(lm_scoring, "CHUNK_WORDS", 9000)
    order = np.random.default_rng(3).permutation(np.repeat(np.arange(70_000), 2)).reshape(700, 200)
    texts = {i: [f"w{n}" for n in line] + ["Same", "same", "END"] * (i % 3) for i, line in enumerate(order.tolist())}
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string").repartition(4)
    found = lm_scoring.score_documents(table, table.where("doc_id % 5 = 0").select("doc_id")).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    texts = {i: ["", *(w.lower() for w in t)] for i, t in texts.items()}
    count = lambda chosen: (Counter(w for t in chosen for w in t), Counter(p for t in chosen for p in zip(t, t[1:])), sum(len(t) - 1 for t in chosen))
    models = [count([t for i, t in texts.items() if i % 5 == 0]), count(list(texts.values()))]
    different = len(models[1][0]) - 1
    for r in found:
        text = texts[r["doc_id"]]
        own, none = count([text]), (Counter(), Counter(), 0)
        # No model has the text itself in its counts.
        left = [[x - y for x, y in zip(m[2:], o[2:])] for m, o in zip(models, (none if r["doc_id"] % 5 else own, own))]
        size = left[0][0]
        for (words, pairs, _), (total,), o, loss in zip(models, left, (none if r["doc_id"] % 5 else own, own), (r["target_loss"], r["background_loss"])):
            k, b0 = size / total, lm_scoring.BACKOFF
            single = lambda w: ((words[w] - o[0][w]) * k + 1) / (size + different)
            each = [-np.log(((pairs[a, b] - o[1][a, b]) * k + b0 * single(b)) / ((words[a] - o[0][a]) * k + b0)) for a, b in zip(text, text[1:])]
            assert loss == pytest.approx(np.mean(each))


def test_being_in_the_target_does_not_lower_a_score(spark):
    # Made-up texts of one kind, half of which is put into the target at random.
    table = spark.createDataFrame([(i, prose(i, 60)) for i in range(400)], "doc_id long, text string")
    chosen = set(np.random.default_rng(1).permutation(400)[:200].tolist())
    found = lm_scoring.score_documents(table, spark.createDataFrame([(i,) for i in chosen], "doc_id long")).collect()
    inside, outside = ([r["score"] for r in found if (r["doc_id"] in chosen) == k] for k in (True, False))
    assert abs(np.mean(inside) - np.mean(outside)) < 0.2 * np.std(outside + inside)


def test_target_texts_score_lower(spark, empty):
    # Two made-up domains that differ in word order only partly and in vocabulary.
    first, second = (lambda i: prose(i, 80)), (lambda i: prose(i, 80).replace("ba", "qui").replace("ti", "zo"))
    table = spark.createDataFrame([(i, (first if i % 2 else second)(i)) for i in range(300)] + [(999, None)], "doc_id long, text string")
    found = lm_scoring.score_documents(table, spark.createDataFrame([(i,) for i in range(1, 200, 2)], "doc_id long")).collect()
    scores = {r["doc_id"]: r["score"] for r in found}
    assert len(scores) == 301 and scores[999] == 0
    assert np.mean([scores[i] < scores[i + 1] for i in range(201, 299, 2)]) > 0.95
    assert lm_scoring.score_documents(empty, empty.select("doc_id")).count() == 0


def test_neighbours_equal_brute_force_on_small_tables(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 8)).round(1)
    vectors[50:80] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [None] * 8), (1003, [float("nan")] * 8), (1004, [1.0]), (1005, [float("inf")] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    stored = np.array(vectors, dtype=np.float32).astype(float)
    found = {}
    for r in nearest.nearest_vectors(table, table.where("vec_id % 25 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 9)))
    assert sorted(found) == list(range(0, 400, 25))
    for query, hits in found.items():
        far = np.sqrt(((stored - stored[query]) ** 2).sum(axis=1))
        order = [i for i in np.argsort(far, kind="stable").tolist() if i != query][:10]
        assert hits == [(i, round(float(far[i]), 9)) for i in order]
    twice = table.union(table.where("vec_id < 200"))
    again = nearest.nearest_vectors(twice, table.where("vec_id % 25 = 0"), k=10).orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in again] == [i for query in sorted(found) for i, _ in found[query]]
    few = table.where("vec_id < 4")
    assert nearest.nearest_vectors(few, few).count() == 12
    none = table.where("vec_id < 0")
    assert nearest.nearest_vectors(none, none).count() == 0


def test_kernel_equals_its_definition():
    def sequences(word: str) -> list[tuple[str, float]]:
        """All triples of letters within the span, each with its weight."""
        places = [(i, j, k) for i in range(len(word)) for j in range(i + 1, len(word)) for k in range(j + 1, min(len(word), i + toxicity.SPAN))]
        return [(word[i] + word[j] + word[k], toxicity.DECAY ** (k - i + 1)) for i, j, k in places]

    words = ["kruxtzka", "krutzka", "banana", "abc", "ab", "aaaaaaaaaaaa", "zyxwvutsrqponm"]
    found = toxicity.apply_table(toxicity.kernel_tables(words), words)
    for i, u in enumerate(words):
        for j, v in enumerate(words):
            a, b = sequences(u), sequences(v)
            size = sum(x * x for _, x in a) ** 0.5 * sum(y * y for _, y in b) ** 0.5
            assert found[i, j] == pytest.approx(sum(x * y for s, x in a for t, y in b if s == t) / size if size else 0, rel=1e-4, abs=1e-5)
