"""What each query returns, against plain Python over small tables that the test writes. All texts are made up."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import pytest
import tiktoken
import xxhash
from shelfwise.llm import byte_bpe, queries

draw = random.Random(21)
WORDS = ["".join(draw.choices("abcdefghijklmnoprstu", k=draw.randint(2, 9))) for _ in range(500)]
prose = lambda n: " ".join(draw.choices(WORDS, k=n))
ITEM, COPIED, KEY = prose(40), prose(90), "AKIA" + "5R" * 8
ODD = {900: None, 901: "", 902: " \n ", 903: COPIED, 904: COPIED, 905: f"{COPIED} end", 906: f"{prose(20)} {ITEM} {prose(20)}",
       907: f"Füße token = \"s3cr3t-value\" and {KEY} {'0f' * 15} {prose(30)}", 908: "ä" * 700, 909: prose(9000), 910: "Tabs\tand  spaces!"}
TEXTS = {k: prose(60) + (" vile scoundrel rabble" if k % 5 == 0 else "") for k in range(400)} | ODD
URLS = ["http://a.org/x", "https://www.Example.org/es/1?q", "http://example.org/en/12", "http://b.com/fr/#x", "http://b.com/de/", "none", None, "x://com"]
PAGES = [(k, URLS[k % len(URLS)], [None, "", "<p>é</p>", f"<i>{k}</i>"][k % 4]) for k in range(40)]


@pytest.fixture(scope="module")
def base(spark):
    """A data folder whose tables have extra columns with clashing names."""
    folder = tempfile.mkdtemp(prefix="corpus-")
    tables = {
        "documents": ([(k, t, "xx", None, None if t is None else len(t), 1, "y") for k, t in TEXTS.items()],
                      "doc_id long, text string, lang string, source string, n_chars long, id int, hash string"),
        "labels": ([(k, None, int(k % 5 == 0)) for k in range(400)] + [(901, 1, None)], "doc_id long, quality int, toxic int"),
        "pages": ([(*p, "z") for p in PAGES], "page_id long, url string, html string, digest string"),
        "benchmark": ([(1, ITEM), (2, None)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_toxicity_scores(spark, base):
    found = queries.toxicity_scores(spark, base).collect()
    assert sorted(r.doc_id for r in found) == sorted(TEXTS)
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    assert all(r.predicted == int(r.doc_id % 5 == 0) for r in found if r.held_out and r.doc_id < 400)


def test_token_round_trip(spark, base):
    ranks = {base64.b64decode(t): int(n) for t, n in map(bytes.split, byte_bpe.read_ranks().splitlines())}
    coder = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {k: coder.encode_ordinary(t or "") for k, t in TEXTS.items()}
    expected = {(k, len(i), sha(b"".join(n.to_bytes(4, "little") for n in i)), sha(TEXTS[k] or "")) for k, i in ids.items()}
    assert {tuple(r) for r in queries.token_round_trip(spark, base).collect()} == expected


def test_page_captures(spark, base):
    first = {}
    for k, _, html in sorted(PAGES):
        first.setdefault(html or "", k)
    expected = {(k, len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
                 *(("response", None) if first[h or ""] == k else ("revisit", first[h or ""]))) for k, _, h in PAGES}
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert {tuple(r) for r in queries.page_captures(spark, base).select(*columns).collect()} == expected


def test_document_shards(spark, base):
    found = queries.document_shards(spark, base).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in found} == {(k, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in TEXTS.items()}
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert (r.law, r.grown_shard) == ("bytes", None)
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_url_verdicts(spark, base):
    def judged(url):
        _, scheme, rest = (url or "").partition("://")
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest if scheme else "").groups()
        host = host.lower()
        fitting = [(len(h + p), h + p, v) for v, h, p in queries.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))
    expected = {(k, *judged(url)) for k, url, _ in PAGES}
    assert {tuple(r) for r in queries.url_verdicts(spark, base).select("page_id", "host", "path", "rule", "verdict").collect()} == expected


def test_repeated_strings(spark, base):
    length, data = 400, {k: (t or "").encode() for k, t in TEXTS.items()}
    seen = Counter(d[k:k + length] for d in data.values() for k in range(len(d) - length + 1))
    for r in queries.without_repeated_strings(spark, base).collect():
        own = data[r.doc_id]
        gone = bytearray(len(own))
        for k in range(len(own) - length + 1):
            if seen[own[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        runs = sum(1 for removed, _ in groupby(gone) if removed)
        assert tuple(r) == (r.doc_id, len(own), sum(gone), runs, sha(bytes(b for b, out in zip(own, gone) if not out)))


def test_near_duplicate_groups(spark, base):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = {k: fingerprint(t) for k, t in TEXTS.items()}
    group = {k: k for k in prints}
    for _ in range(3):
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    found = queries.near_duplicate_groups(spark, base).collect()
    assert {tuple(r) for r in found} == {(k, f"{prints[k]:016x}", group[k]) for k in prints}
