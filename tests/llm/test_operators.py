"""The corpus operators against brute force on small rows, odd ones included. All texts are made up."""

from __future__ import annotations

import gzip
import random
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import (
    byte_bpe, components, decontamination, multiset_hash, repeated_text, sharding, simhash, toxicity, url_rules, warc)

SCHEMA = "doc_id long, text string, score int, block string, fingerprint string"
draw = random.Random(5)
WORDS = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(draw.choices(WORDS, k=words))


PASSAGE, LONG = prose(120), prose(3000)
TEXTS = [None, "", " \n ", "one", PASSAGE, PASSAGE, PASSAGE + " end", prose(60) + " " + PASSAGE, LONG, LONG + "!", "ab" * 700,
         *(prose(draw.randint(1, 200)) for _ in range(30))]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with clashing column names, a null id and a row given twice."""
    rows = [(k if k != 12 else None, text, 1, "x", None) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_strings_by_brute_force(spark, docs, nothing, monkeypatch):
    given = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    length, seen = repeated_text.LENGTH, {}
    for _, data in given:
        for k in range(len(data) - length + 1):
            seen[data[k:k + length]] = seen.get(data[k:k + length], 0) + 1
    expected = []
    for number, data in given:
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            if seen[data[k:k + length]] > 1:
                gone[k:k + length] = True
        expected.append((str(number), bytes(b for b, out in zip(data, gone) if not out)))
    for crowd in (repeated_text.CROWD, 1):
        monkeypatch.setattr(repeated_text, "CROWD", crowd)
        found = repeated_text.remove_repeated(spark, docs).collect()
        assert sorted((str(r.doc_id), bytes(r.kept)) for r in found) == sorted(expected)
    assert repeated_text.remove_repeated(spark, nothing).count() == 0


def test_cover_has_every_difference():
    assert {(a - b) % 307 for a in repeated_text.COVER for b in repeated_text.COVER} == set(range(307))


def test_near_duplicates_by_brute_force(spark, docs, nothing):
    prints = {(r.doc_id, simhash.fingerprint(r.text, 4)) for r in docs.collect()}
    group = {p: p for _, p in prints}
    for _ in group:
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    smallest = {}
    for number, p in prints:
        if number is not None:
            smallest[group[p]] = min(number, smallest.get(group[p], number))
    found = simhash.near_duplicates(spark, docs).collect()
    assert len(found) == docs.count()
    for r in found:
        assert r.component_id == smallest.get(group[int(r.fingerprint, 16)])
    kept = [r.doc_id for r in simhash.one_per_group(spark, docs).collect()]
    assert sorted(k for k in kept if k is not None) == sorted(set(smallest.values())) and kept.count(None) == 1
    assert simhash.near_duplicates(spark, nothing).count() == 0 == simhash.one_per_group(spark, nothing).count()


def test_near_duplicates_accept_any_extra_column(spark):
    rows = [(1, "a b c d e", 5, 6, 7, 8), (2, "a b c d e", 5, 6, 7, 8), (2, "q r s t u", 5, 6, 7, 8), (2, "q r s t u", 5, 6, 7, 8)]
    table = spark.createDataFrame(rows, "doc_id long, text string, id int, _id int, rows int, kept int")
    kept = simhash.one_per_group(spark, table)
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = components.connected_components(spark, links).collect()
    assert len(found) == 40 and {r.component for r in found} == {0}


def test_long_texts_encode_as_a_whole(spark, docs, nothing):
    ranks = byte_bpe.read_ranks()
    coder = byte_bpe.encoding(ranks)
    encoded = byte_bpe.encode_texts(docs, ranks, chunk_chars=300)
    assert encoded.columns == ["doc_id", "score", "block", "fingerprint", "token_ids"]
    found = encoded.select("token_ids", byte_bpe.decode_ids(F.col("token_ids"), ranks).alias("text")).collect()
    texts = [r.text or "" for r in docs.collect()]
    assert sorted(bytes(r.text) for r in found) == sorted(t.encode() for t in texts)
    assert sorted(bytes(r.token_ids) for r in found) == sorted(np.array(coder.encode_ordinary(t), "<u4").tobytes() for t in texts)
    assert byte_bpe.encode_texts(nothing, ranks).count() == 0
    odd = "a  b\n\n\n c   " * 40 + "x" * 900 + "   y's 12 3\t" * 30
    assert "".join(byte_bpe.chunks(odd, 50, 10)) == odd
    assert [i for piece in byte_bpe.chunks(odd, 50, 10) for i in coder.encode_ordinary(piece)] == coder.encode_ordinary(odd)


def test_texts_without_white_space_are_cut_between_pre_tokens(spark):
    ranks = byte_bpe.read_ranks()
    coder = byte_bpe.encoding(ranks)
    for signs in ("ab1'2s,", "é9漢字'll!", "x'sʼ²½_\u0301"):
        text = "".join(draw.choices(signs, k=20_000))
        pieces = list(byte_bpe.chunks(text, 500, 20))
        assert len(pieces) > 20 and "".join(pieces) == text
        assert [i for piece in pieces for i in coder.encode_ordinary(piece)] == coder.encode_ordinary(text)
    table = spark.createDataFrame([(1, "a1" * 600, "old", 5)], "doc_id long, text string, token_ids string, col1 int")
    encoded = byte_bpe.encode_texts(table, ranks, chunk_chars=300)
    assert encoded.columns == ["doc_id", "col1", "token_ids"]
    assert [(r.col1, bytes(r.token_ids)) for r in encoded.collect()] == [(5, np.array(coder.encode_ordinary("a1" * 600), "<u4").tobytes())]


def test_archives_round_trip_in_order(spark):
    pages = [(3, "http://b.example.com/x", "<p>\r\n\r\nWARC/1.1\r\n"), (1, "http://a.example.com/y", "same"), (2, None, "same"),
             (4, "http://a.example.com/\r\nz", None), (5, "no scheme", ""), (6, "http://a.example.com/y", "ü\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = warc.archive_pages(spark, table).collect()
    by_id = {r.page_id: r for r in found}
    for number, _, html in pages:
        assert by_id[number].payload_bytes == len((html or "").encode())
    assert (by_id[2].record_type, by_id[2].refers_to, by_id[5].refers_to) == ("revisit", 1, 4)
    assert by_id[2].payload_digest == by_id[1].payload_digest and by_id[3].record_type == "response"
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)
    assert warc.archive_pages(spark, table.limit(0)).count() == 0


def test_payloads_are_found_by_file_and_offset(spark):
    folder = tempfile.mkdtemp(prefix="archives-") + "/made"
    # Payloads that look like records, hold line ends of all kinds or nothing.
    texts = ["WARC/1.1\r\nWARC-Type: response\r\n\r\n", "ü\r\n\n\r", "", "\n\n", None, *(prose(20) for _ in range(40))]
    pages = spark.createDataFrame([(k, f"http://h{k % 7}.org/{k}", t) for k, t in enumerate(texts)], "page_id long, url string, html string")
    warc.write_archives(spark, pages.repartition(3), folder)
    index = warc.capture_index(spark, warc.read_captures(spark, folder))
    rows = {(r.file, r.offset): r for r in index.collect()}
    assert len(rows) == len(texts) and len({file for file, _ in rows}) == 3
    unpacked = {name: gzip.open(f"{folder}/{name}").read() for name, _ in rows}
    assert all(unpacked[file][offset:].startswith(b"WARC/1.1\r\nWARC-Type: " + r.record_type.encode()) for (file, offset), r in rows.items())
    wanted = index.where("page_id % 2 = 0")
    found = {rows[r.file, r.offset].page_id: r.payload for r in warc.read_payloads(spark, folder, wanted).collect()}
    assert found == {k: None if k == 4 else (t or "").encode() for k, t in enumerate(texts) if k % 2 == 0}
    assert warc.read_payloads(spark, folder, wanted.limit(0)).count() == 0


def test_stretches_in_order_are_merged_whatever_the_arrival(spark):
    rows = [(draw.choice("abc"), draw.choice("xy"), draw.randint(0, 5)) for _ in range(3000)]
    for given in (rows, sorted(rows), sorted(rows[:1500]) + sorted(rows[1500:]), []):
        table = pa.table({c: pa.array([r[k] for r in given], t) for k, (c, t) in enumerate(
            (("key", pa.string()), ("time", pa.string()), ("page", pa.int64())))})
        stretches = warc.sorted_stretches(table, table.column_names)
        assert [r[:3] for r in warc.merge_runs(stretches)] == sorted(given)
    assert len(warc.sorted_stretches(table.slice(0, 0), table.column_names)) <= 1


def test_loser_tree_merges_any_number_of_runs():
    for count in range(9):
        runs = [sorted(draw.choices(range(50), k=draw.randint(0, 12))) for _ in range(count)]
        assert list(warc.merge_runs([[(x,) for x in run] for run in runs])) == sorted((x,) for run in runs for x in run)


def test_shards_are_even_and_gapless(spark, docs, nothing):
    rows = [(k, "copied " * 30 if k % 3 == 0 else prose(30)) for k in range(600)]
    found = sharding.shard_by_size(spark, spark.createDataFrame(rows, "doc_id long, text string"), shards=4).collect()
    sizes = [sum(r.size for r in found if r.shard == s) for s in range(4)]
    assert max(sizes) < 1.15 * min(sizes)
    for s in range(4):
        slots = sorted(r.slot for r in found if r.shard == s)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_size(spark, docs).count() == docs.count()
    assert sharding.shard_by_size(spark, nothing).count() == 0


def test_only_groups_that_fit_no_shard_are_split(spark):
    # Four shards of about 2,500 bytes: two groups fit one shard each, the third is larger than any.
    groups = {"a" * 99: 12, "b" * 99: 20, "c" * 99: 40}
    rows = [t for t, n in groups.items() for _ in range(n)] + [prose(5) for _ in range(80)]
    found = sharding.shard_by_size(spark, spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), shards=4).collect()
    shards_of = {t: {r.shard for r in found if rows[r.doc_id] == t} for t in groups}
    assert [len(s) for s in shards_of.values()][:2] == [1, 1] and len(shards_of["c" * 99]) > 1
    sizes = [sum(r.size for r in found if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) < 0.1 * max(sizes)


def test_rows_larger_than_a_shard_leave_the_others_even():
    places, room = sharding.placed_groups([(900, 1, 1), (300, 2, 1), (120, 3, 4), (500, 4, 50)], 4, 2000)
    assert places.keys() == {1, 2, 3, 4} and len(set(places.values())) == 4
    loads = [sum(size for size, key, _ in [(900, 1, 1), (300, 2, 1), (120, 3, 4), (500, 4, 50)] if places[key] == s) for s in range(4)]
    assert sum(room) == pytest.approx(2000 - sum(loads))
    assert {round(load + r) for load, r in zip(loads, room) if r} == {300}
    assert sharding.placed_groups([], 3, 0) == ({}, [0.0, 0.0, 0.0])


def test_longest_url_rule_wins(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "www.example.org", "/es/a")]
    urls = {"http://x.org/": "org/", "http://WWW.Example.org/es/b": "example.org/es/", "http://www.example.org/es/ab?q": "www.example.org/es/a",
            "http://exampleorg/": None, "http://notexample.org/es/": "org/", "http://org": None, "org/": None, None: None, "": None}
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: r.rule for r in url_rules.judge_urls(spark, pages, rules).collect()}
    assert found == dict(enumerate(urls.values()))
    assert url_rules.judge_urls(spark, pages.limit(0), rules).count() == 0


def test_reparameterised_questions_are_found(spark, nothing):
    item = "A train leaves Boston at 40 km per hour and reaches Denver after 12 hours, how far did the train from Boston go"
    swapped = item.replace("40", "75").replace("Boston", "Madrid")
    mixed = swapped.replace("from Madrid", "from Lisbon")
    docs = spark.createDataFrame([(1, prose(20) + ". " + item), (2, swapped), (3, mixed), (4, prose(90)), (5, None), (None, item), (2, swapped)],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(9, item), (8, None), (7, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed_slots for r in decontamination.contaminated(spark, docs, bench).collect()}
    assert found == {(1, 9): 0, (2, 9): 2}
    assert decontamination.without_benchmark(spark, docs, bench).count() == 4
    assert decontamination.contaminated(spark, nothing, bench).count() == 0


def test_windows_of_texts_in_a_row_are_those_of_each_text():
    codes, kinds, parts = np.arange(1, 13, dtype=np.uint64) << np.uint64(4), np.zeros(12, np.int8), np.array([7, 2, 3])
    places, lengths, hashes = decontamination.windows(codes, kinds, parts, 5)
    assert places.tolist() == [0, 1, 2, 7, 9] and lengths.tolist() == [5, 5, 5, 2, 3]
    alone = [decontamination.windows(codes[a:b], kinds[a:b], np.array([b - a]), 5)[2].tolist() for a, b in ((0, 7), (7, 9), (9, 12))]
    assert hashes.tolist() == sum(alone, [])


def test_changed_names_may_open_sentences_and_have_more_words(spark):
    apples = "Tom has 5 apples. Tom buys 3 more. How many apples does Tom have?"
    train = "A train leaves Boston at 40 km per hour and reaches Denver after 12 hours, how far did the train from Boston go"
    docs = spark.createDataFrame([
        (1, apples.replace("Tom", "Sam")), (2, "Exercise " + apples.replace("Tom", "Mary Ann")), (3, apples.replace("Tom", "Sam", 1).replace("Tom", "Eve", 1)),
        (4, train.replace("Boston", "New York")), (5, prose(9) + ". " + train.replace("Boston", "New York", 1))], "doc_id long, text string")
    bench = spark.createDataFrame([(1, apples), (2, train)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed_slots for r in decontamination.contaminated(spark, docs, bench).collect()}
    assert found == {(1, 1): 1, (2, 1): 1, (4, 2): 1}


def test_copies_of_numbers_and_names_are_found(spark):
    items = ["2 3 5 7 11 13 17 19 23", "Paris, Rome, Berlin, Madrid, Lisbon, Vienna", "The Old Man And The Sea", "Oslo 1 Bern 2 Riga 3 Kiev 4"]
    docs = spark.createDataFrame([*((k, f"{prose(9)} Anna {item} Otto {prose(9)}") for k, item in enumerate(items)),
                                  (8, "4 6 8 9 10 12 14 15 16"), (9, "Porto, Turin, Bonn, Malaga, Faro, Graz")], "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.covered, r.changed_slots) for r in decontamination.contaminated(spark, docs, bench).collect()}
    assert found == {(k, k): (1.0, 0) for k in range(len(items))}
    assert sorted(r.doc_id for r in decontamination.without_benchmark(spark, docs, bench).collect()) == [8, 9]


def test_fingerprints_ignore_paragraph_order(spark):
    one, two = prose(50), prose(50)
    rows = spark.createDataFrame([(1, f"{one}\n{two}"), (2, f"{two}\n{one}"), (3, one), (4, "")], "doc_id long, text string")
    prints = multiset_hash.add_fingerprints(rows, ["doc_id"], "text")
    found = {r.doc_id: r.f for r in prints.select("doc_id", multiset_hash.fingerprint_text(F.col("exact"), F.col("pairs")).alias("f")).collect()}
    assert found[1] == found[2] and len(set(found.values())) == 3


def test_fingerprints_neither_group_nor_move_rows(spark):
    text = "to be or not to be " * 40
    rows = spark.createDataFrame([(1, text), (1, text), (2, None)], "doc_id long, text string")
    prints = multiset_hash.add_fingerprints(rows, ["doc_id"], "text")
    plan = prints._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan
    one, two = prints.collect()
    assert one == two and sum(one.pairs) == len(f"\n {text} \n".split(" "))


def test_paragraphs_can_be_put_in_and_taken_out(spark):
    paragraphs = ["one two  three", "", " four", "five", "one two  three"]
    rows = [(k, "\n".join(paragraphs[:k] + paragraphs[k + 1:]), p) for k, p in enumerate(paragraphs)] + [(9, "\n".join(paragraphs), None)]
    table = spark.createDataFrame(rows, "k int, text string, paragraph string")
    prints = multiset_hash.add_fingerprints(table, ["k", "paragraph"], "text")
    vectors = (F.col("exact"), F.col("pairs"))
    grown = prints.select("*", *(c.alias(n) for c, n in zip(multiset_hash.insert_paragraph(*vectors, F.col("paragraph")), ("more", "more_pairs"))))
    again = grown.select("*", *(c.alias(n) for c, n in zip(
        multiset_hash.delete_paragraph(F.col("more"), F.col("more_pairs"), F.col("paragraph")), ("less", "less_pairs")))).collect()
    whole = next(r for r in again if r.k == 9)
    for r in again:
        assert (r.more, r.more_pairs) == (whole.exact, whole.pairs)
        assert (r.less, r.less_pairs) == (r.exact, r.pairs)


def test_toxicity_ignores_named_groups(spark, nothing):
    rows = [(k, prose(40) + (" vile scoundrel women" if k % 4 == 0 else ""), k % 4 == 0) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    labels = table.where("doc_id < 300").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    model = toxicity.train_toxicity(table, labels)
    scores = {r.doc_id: r.s for r in table.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()}
    assert all((scores[k] >= 0.3) == toxic for k, _, toxic in rows if k >= 300)
    assert model.score(prose(30) + " women", {}) < 0.3 and model.score(None, {}) < 0.3
    empty = toxicity.train_toxicity(nothing, labels.limit(0))
    assert nothing.select(toxicity.toxicity(F.col("text"), empty)).count() == 0


def test_nothing_is_toxic_without_labels_to_learn_from(spark, docs):
    for rows in ([], [(1, None), (None, 1)], [(4, 1), (5, 1)], [(900, 0), (901, 1)]):
        model = toxicity.train_toxicity(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        assert docs.where(toxicity.toxicity(F.col("text"), model) < 0.3).count() == docs.count()
