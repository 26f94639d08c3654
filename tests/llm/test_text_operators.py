"""Text operators against plain Python versions of the same rules, on small rows made up here."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from tidewater.llm import decontaminate, packing, passages, personal, quality, secrets, shards, simhash
from tidewater.llm.automaton import SuffixAutomaton

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, hash long, row string"  # two names that the operators use themselves


def words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, repeated words, and rows with little or nothing in them."""
    base, shared = words(300, 1), words(70, 2)
    made = {
        1: " ".join(base), 2: " ".join(base), 3: " ".join([*base[:150], "changed", *base[151:]]), 4: None, 5: "", 6: " \n\t ", 7: "one", 8: "word " * 200,
        9: " ".join([*words(40, 3), *shared, *words(40, 4)]), 10: "\n".join([*words(30, 5), *shared, *words(60, 6)]), 11: " ".join(shared), 12: " ".join(base[:49]), 13: " ".join(base[10:60]),
        14: "word " * 120 + "end", 15: "x" * 50_000, 16: " ".join(words(6000, 7)), 17: "a\xa0b \x1c c\u2003d",
    }
    return made | {100 + i: " ".join([*words(20, 50 + i), *shared[5:60], *words(9, 90 + i)]) for i in range(12)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, i, "x") for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_of_earlier_documents_are_removed(docs, no_docs, texts):
    seen, expected = set(), []
    for doc_id, text in sorted(texts.items()):
        found = WORD.findall(text or "")
        windows = [tuple(found[i : i + 50]) for i in range(len(found) - 49)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        seen.update(windows)
        expected.append((doc_id, len(found), len(gone), " ".join(w for j, w in enumerate(found) if j not in gone)))
    assert sum(n for _, _, n, _ in expected) > 1000
    assert sorted(tuple(r) for r in passages.remove_repeated_passages(docs).collect()) == expected
    assert passages.remove_repeated_passages(no_docs).count() == 0


def test_rows_with_one_id_or_none_keep_their_passages(spark):
    text = " ".join(words(80, 9))
    rows = passages.remove_repeated_passages(spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")).collect()
    assert [r.n_removed for r in rows] == [0, 0, 0]


def test_automaton_finds_the_longest_shared_run():
    draw = random.Random(4)
    items = [[draw.randrange(3) for _ in range(draw.randrange(12))] for _ in range(30)]
    automaton = SuffixAutomaton()
    for item in items:
        automaton.add(item)
    runs = {tuple(i[a:b]) for i in items for a in range(len(i)) for b in range(a + 1, len(i) + 1)}
    stream = [draw.randrange(4) for _ in range(400)]
    for at, (_, length) in enumerate(automaton.matches(stream), 1):
        assert length == max((n for n in range(1, min(at, 12) + 1) if tuple(stream[at - n : at]) in runs), default=0)


def test_benchmark_items_are_found_and_cut(spark, docs, no_docs, monkeypatch):
    item = [w.replace("é", "e") for w in words(14, 20)]
    rows = [(1, f"Start. {' '.join(item[2:13]).upper()}! End"), (2, " ".join(item[:9])), (3, "say 'Short, item' twice: short item"), (4, None), (5, "short x item")]
    given = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(item)), ("b", "short item"), ("c", None), ("d", "..."), (None, "end")], "item_id string, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 3)  # so that items come in several blocks
    found = {r.row.doc_id: (r.n_words, len(r.hits), r["items"]) for r in decontaminate.match_test_items(given, items).collect()}
    assert found == {1: (13, 12, ["a"]), 2: (9, 0, []), 3: (6, 4, ["b"]), 4: (0, 0, []), 5: (3, 0, [])}
    cut = {r.doc_id: r.text for r in decontaminate.remove_test_items(given, items).collect()}
    assert cut == {1: "Start. ", 2: rows[1][1], 3: "say '' twice: ", 4: None, 5: "short x item"}
    assert decontaminate.match_test_items(no_docs, items).count() == 0
    kept = decontaminate.remove_test_items(docs, items.limit(0))
    assert kept.columns == docs.columns and kept.exceptAll(docs).count() == 0


def test_near_duplicates_match_all_pairs(docs, no_docs, texts):
    def plain(text):
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxh64_intdigest(" ".join(found[i : i + 3]), 42) for i in range(max(1, len(found) - 2))] if found else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: plain(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    rows = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (prints[i], group[i]) for i in prints}
    assert group[4] == group[5] == group[6] == 4 and group[2] == 1
    assert simhash.near_duplicate_groups(no_docs).count() == 0


@pytest.mark.parametrize("radius", [2, 3])
def test_fingerprints_within_the_radius_meet(radius):
    draw = random.Random(radius)
    masks = simhash._masks(radius)
    for _ in range(300):
        a = draw.getrandbits(64)
        b = a ^ sum(1 << i for i in draw.sample(range(64), radius))
        assert {(a & k % 2**64) ^ f % 2**64 for k, f in masks} & {(b & k % 2**64) ^ f % 2**64 for k, f in masks}


def test_dense_groups_stay_connected_with_few_links():
    draw = np.random.default_rng(1)
    prints = np.unique(draw.integers(0, 2**12, 3000))
    a, b = simhash._verified(np.zeros(len(prints), np.int64), prints, 3)
    assert len(a) < 20 * len(prints) and (np.bitwise_count(a ^ b) <= 3).all()
    group = {int(p): int(p) for p in prints}
    for x, y in [*zip(a.tolist(), b.tolist())] * 12:
        group[x] = group[y] = min(group[x], group[y])
    assert len(set(group.values())) == 1


def test_quality_counts_and_votes(docs, no_docs, texts):
    for row in quality.measure(docs).collect():
        text = texts[row.row.doc_id] or ""
        found, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
        repeated = {j for i in range(len(found) - 7) if windows[tuple(found[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(repeated))
    assert quality.judge_quality(quality.measure(no_docs)).count() == 0


def test_learned_votes_agree_with_labels(spark, sf_dir):
    """The learner never sees the labels; at most one in fifty may disagree, short texts aside."""
    judged = quality.judge_quality(quality.measure(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    both = judged.filter("n_words >= 20").select("row.doc_id", "p_good").join(labels, "doc_id")
    wrong, total = both.agg(F.count_if((F.col("p_good") >= 0.5) != (F.col("quality") == 1)), F.count("*")).first()
    assert total > 300 and wrong <= total / 50


def test_a_contradicted_rule_loses_weight():
    found = quality.pattern_probabilities({"+0+": 500, "0-0": 30, "+-+": 400, "000": 5})
    assert found["+-+"] > 0.9 and found["000"] == 0.5 and abs(found["0-0"] - 0.5) < 0.01
    assert quality.pattern_probabilities({}) == {}


def test_shards_hold_equal_bytes(spark, no_docs):
    text = " ".join(words(200, 3))
    rows = [(i, text if i % 3 == 0 else " ".join(words(i % 90, i))) for i in range(3000)] + [(None, None), (7, "x"), (7, "x")]
    given = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    dealt = shards.deal_into_shards(given, shards=16).collect()
    assert len(dealt) == len(rows)
    total = sum(r.size for r in dealt)
    assert total == sum(len((t or "").encode()) + 1 for _, t in rows)
    for shard in range(16):
        own = [r for r in dealt if r.shard == shard]
        assert sorted(r.slot for r in own) == [*range(len(own))]
        assert abs(sum(r.size for r in own) - total / 16) <= max(r.size for r in dealt)
    assert shards.deal_into_shards(no_docs).count() == 0


def test_shards_hold_whole_records(spark, docs):
    given = docs.union(spark.createDataFrame([(7, "one", 70, "y"), (7, "other", 71, None)], SCHEMA))  # id 7 is there already
    dealt = shards.deal_into_shards(given, shards=3).select("row.*", "shard", "slot").cache()
    assert dealt.select(given.columns).exceptAll(given).count() == 0 and dealt.count() == given.count()
    assert dealt.select("shard", "slot").distinct().count() == given.count()


TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_encoder_gives_the_tokenizers_ids():
    draw = random.Random(1)
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = packing.TextEncoder(file.read())
    parts = ["a", "b", "é", " ", "  ", "\n", ".", ",", "'s", "'", "7", "\t", "\xa0", "<|endoftext|>", "_", "\x1c", "日", "\u0301", "the", " of", "x" * 1200]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 9)))
        assert encoder.encode(text) == np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packed_sequences_give_the_documents_back(docs, no_docs, texts):
    packed = packing.pack_documents(docs, TOKENIZER, capacity=256).cache()
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = packing.TextEncoder(file.read())
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(packed).collect()}
    assert sorted(sequences) == [*range(len(sequences))] and max(map(len, sequences.values())) <= 256
    read = {i: b"" for i in texts}
    for r in packed.orderBy("doc_id", "piece").collect():
        assert r.start == len(read[r.doc_id]) // 4
        read[r.doc_id] += sequences[r.sequence_id][r.offset : r.offset + r.length].tobytes()
    assert read == {i: encoder.encode(t) + bytes(4) for i, t in texts.items()}
    assert packing.pack_documents(no_docs, TOKENIZER).count() == 0


def test_the_corpus_comes_out_as_sequences_of_tokens(spark, small_dir, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(TOKENIZER))
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(50).cache()
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = packing.TextEncoder(file.read())
    read: dict[int, dict[int, bytes]] = {r.doc_id: {} for r in docs.collect()}
    for r in corpus_pipeline.pack(spark, docs, small_dir).collect():
        assert len(r.ids) == 4 * sum(p.length for p in r.pieces) <= 4 * 2048
        for p in r.pieces:
            read[p.doc_id][p.start] = bytes(r.ids[4 * p.offset : 4 * (p.offset + p.length)])
    assert {i: b"".join(parts[k] for k in sorted(parts)) for i, parts in read.items()} == {r.doc_id: encoder.encode(r.text) + bytes(4) for r in docs.collect()}


def test_best_fit_equals_one_document_at_a_time():
    draw = random.Random(8)
    for _ in range(50):
        lengths = sorted((draw.randint(1, 40) for _ in range(draw.randint(1, 200))), reverse=True)
        gaps: list[int] = []
        for n in lengths:
            if fits := [g for g in gaps if g >= n]:
                gaps.remove(min(fits))
                gaps.append(min(fits) - n)
            else:
                gaps.append(40 - n)
        runs = packing.best_fit(Counter(lengths), 40)
        ends = np.r_[runs[1:, 1], 0]
        used: Counter = Counter()
        for (length, rank, first, each, _), end in zip(runs.tolist(), ends.tolist()):
            end = end if end > rank else Counter(lengths)[length]
            for i in range(end - rank):
                used[first + i // each] += length
        assert sorted(40 - u for u in used.values()) == sorted(gaps)


def test_personal_data_of_fixed_form():
    text = "mail a.b@c.org, x@y or +1 (714) 555-9345 at 10.0.0.256 and 10.0.0.25.7 card 4111 1111-11111111; 4111111111111112"
    found = [(k, text[a:b]) for k, a, b in personal.pattern_spans(text)]
    assert found == [("email", "a.b@c.org"), ("ip", "10.0.0.25"), ("card", "4111 1111-11111111"), ("phone", "+1 (714) 555-9345")]
    assert personal.pattern_spans("") == []


def test_labeller_on_lines_it_has_not_seen():
    """Held-out accuracy: trained on one set of made-up lines, measured on another."""
    labeller = personal.WordLabeller().train(personal.labelled_lines())
    right = total = false = 0
    for text, spans in personal.labelled_lines(400, seed=99):
        base, more = personal.find_all([text], labeller)[0]
        total += len(spans)
        right += sum(any(k == x and a < z and b > y for x, y, z in base + more) for k, a, b in spans)
        false += bool(base + more) and not spans
    assert right >= 0.95 * total and false <= 4


def test_numbers_anywhere_in_a_long_line_are_found():
    """The names and phone numbers are made up for this test."""
    labeller = personal.WordLabeller().train(personal.labelled_lines())
    numbers = [f"(714) 555-{i}" for i in range(9000, 9060)]
    text = " ".join(f"ta molies reon {n}" for n in numbers)
    base, more = personal.find_all([text, "", numbers[0]], labeller)[0]
    assert not base and [text[a:b] for _, a, b in more] == numbers


def test_personal_data_is_masked(spark, docs, no_docs):
    given = spark.createDataFrame([(1, "ñ x.y@mail.example.com, or 555-123-4567."), (2, None), (3, "Version 2.0 of 2024")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in personal.mask_personal_data(given).collect()} == {1: "ñ <EMAIL>, or <PHONE>.", 2: None, 3: "Version 2.0 of 2024"}
    masked = personal.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.exceptAll(docs).count() == 0
    assert personal.mask_personal_data(no_docs).count() == 0


def test_short_passwords_are_found_by_their_name(spark):
    """The passwords are made up for this test."""
    texts = ['password = "Tr0ub4dor&3"', "config: dbPassword=k7#Qz!m2Xw; next", "pwd: 'aB3$ x9!Lq7'", "the key: always lock the door", "password: required", "version = 2.0&3"]
    given = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.secret) for r in secrets.find_secrets(given, secrets.train(spark)).collect()}
    assert found == {(0, "Tr0ub4dor&3"), (1, "k7#Qz!m2Xw"), (2, "aB3$ x9!Lq7")}


def test_secrets_on_findings_held_out(spark, no_docs):
    """Trained on one set of made-up findings, measured on another."""
    model = secrets.train(spark)
    held_out = secrets.labelled_findings(1000, seed=77)
    rows = [(i, f"{before}{value} ", path) for i, (before, value, path, _) in enumerate(held_out)] + [(-1, None, None), (-2, "", "a")]
    given = spark.createDataFrame(rows, "doc_id long, text string, path string")
    found = {r.doc_id: r for r in secrets.find_secrets(given, model, path_col="path").collect()}
    labels = np.array([label for *_, label in held_out])
    kept = np.array([i in found for i in range(len(held_out))])
    assert (kept == labels).mean() >= 0.95 and -1 not in found
    some = next(r for i, r in found.items() if labels[i])
    assert rows[some.doc_id][1][some.start : some.end] == some.secret
    assert secrets.find_secrets(no_docs, model).count() == 0
