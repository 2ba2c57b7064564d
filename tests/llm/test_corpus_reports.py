"""The corpus reports against plain Python, over real documents and odd ones. Odd texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash

from graincheck.llm import queries

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}
PASSAGE = "a long passage of a benchmark that several documents repeat word for word without saying where it came from"
ODD = [
    None, "", " \n\t", "one", "İ ẞ À #*$%&|<> naïve\n\nnaïve\nnaïve \n", "x" * 20_000, "same words again " * 3_000,
    f"intro {PASSAGE} outro", PASSAGE.upper(), f"{PASSAGE}\n{PASSAGE}",
    "mail jo.doe@mail.example.org or 10.0.0.255, 10.0.0.256, 1.2.3.4.5; call +44 (0)20 7946-0958 or +1 23",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112, and 378282246310005 <|endoftext|> \x00 😀",
]


@pytest.fixture(scope="module")
def folder(spark, data_root, scratch) -> str:
    """Real documents and benchmark items with odd ones among them."""
    import tempfile

    target = tempfile.mkdtemp(prefix="corpus-", dir=scratch)
    real = pq.read_table(f"{data_root}/sf0.001/documents.parquet").select(["doc_id", "text"]).to_pylist()
    rows = [(r["doc_id"], r["text"]) for r in real] + [(10**6 + n, text) for n, text in enumerate(ODD)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(f"{target}/documents.parquet")
    items = [(r["item_id"], r["text"]) for r in pq.read_table(f"{data_root}/sf0.001/benchmark.parquet").to_pylist()]
    kind = "string" if isinstance(items[0][0], str) else "long"
    more = [PASSAGE, "naïve", "", None]
    items += [(f"odd{n}" if kind == "string" else 10**6 + n, text) for n, text in enumerate(more)]
    spark.createDataFrame(items, f"item_id {kind}, text string").write.parquet(f"{target}/benchmark.parquet")
    return target


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in pq.read_table(f"{folder}/documents.parquet").to_pylist()}


def by_id(df, *columns: str) -> dict:
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_report(spark, folder, texts):
    want = {}
    for doc_id, text in texts.items():
        words, lines, seen, repeats = WORDS.findall(text), text.split("\n"), set(), 0
        for line in lines:
            repeats += bool(WORDS.search(line)) and line in seen
            seen.add(line)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        want[doc_id] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(repeated), failed)
    found = queries.quality_report(spark, folder)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert by_id(found, *columns) == want
    assert not any(failed and kept for failed, kept in by_id(found, "base_failed", "kept").values())


def test_benchmark_overlap(spark, folder, texts):
    def words_of(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))

    windows: dict[tuple, set] = {}
    for item in pq.read_table(f"{folder}/benchmark.parquet").to_pylist():
        words = words_of(item["text"])
        for i in range(max(len(words) - 12, 1) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(str(item["item_id"]))
    sizes, want = {len(w) for w in windows}, {}
    for doc_id, text in texts.items():
        words, hit, items = words_of(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    items |= found
                    hit |= set(range(i, i + size))
        want[doc_id] = (len(words), len(hit), len(items), digest(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(words))
    assert by_id(queries.benchmark_overlap(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want
    assert sum(row[4] for row in want.values()) >= 3


def test_near_duplicate_groups(spark, folder, texts):
    prints = {}
    for doc_id, text in texts.items():
        words = WORDS.findall(text.translate(UPPER))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label = {p: min(d for d in prints if prints[d] == p) for p in set(prints.values())}
    links = [(a, b) for a in label for b in label if a < b and (a ^ b).bit_count() <= 2]
    for _ in label:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    want = {doc_id: (f"{p:016x}", label[p]) for doc_id, p in prints.items()}
    assert by_id(queries.near_duplicate_groups(spark, folder), "fingerprint", "component_id") == want


def test_compression_scores(spark, folder, texts):
    tokens = {doc_id: [*WORDS.findall(text.translate(UPPER)), None] for doc_id, text in texts.items()}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(t for doc_id, own in tokens.items() if not held_out[doc_id] for t in own)
    floor = math.log10(counts.total() + len(counts) + 1)
    found = queries.compression_scores(spark, folder).collect()
    assert len(found) == len(texts)
    for row in found:
        own = tokens[row["doc_id"]]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            held_out[row["doc_id"]], len(own), sum(t in counts for t in own), counts.total())
        assert row["base_score"] == pytest.approx(sum(math.log10(counts[t] + 1) - floor for t in own), rel=1e-9)
        assert row["score"] < 0


def test_personal_data_report(spark, folder, texts):
    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    found = by_id(queries.personal_data_report(spark, folder), "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
    for doc_id, text in texts.items():
        spans = [
            (m.start(), n, f"{kind}:{m.start()}:{m.end()}")
            for n, (kind, (pattern, good)) in enumerate(kinds.items()) for m in re.finditer(pattern, text) if good(m.group())
        ]
        names = [name for _, _, name in sorted(spans)]
        *counts, base, every = found[doc_id]
        assert (counts, base) == ([sum(s[1] == n for s in spans) for n in range(4)], digest(",".join(names)))
        assert set(names) <= set(every.split(","))


def test_token_reports(spark, folder, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    start, files, trips = 0, {}, {}
    for doc_id, text in sorted(texts.items()):
        ids = library.encode(text, add_special_tokens=False).ids
        packed = b"".join(i.to_bytes(4, "little") for i in [*ids, 0])
        files[doc_id] = (start, len(ids) + 1, zlib.crc32(packed))
        trips[doc_id] = (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
        start += len(ids) + 1
    assert by_id(queries.token_file_index(spark, folder), "start", "n_tokens", "ids_crc32") == files
    assert by_id(queries.token_round_trip(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == trips
