"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from graincheck.llm import (
    bpe, decontamination, language_id, language_model, pii, quality, queries, simhash, token_files, toxicity, url_filters,
)

PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from the old oak tree at night"
#: NULL, empty, blank, repeated, very long and unusual texts.
ODD = [None, "", "  \n ", PROSE, PROSE, "word " * 30_000, "a" * 50_000, "naïve 中文 😀 <|endoftext|> \x00 end", "Line one.\nLine one.\nLine one."]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts in a table with extra columns whose names the operators use themselves."""
    rows = [(n, text, "en", "s", "x", "y") for n, text in enumerate(ODD)] + [(None, PROSE, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, words string, quality string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_bpe_equals_the_library_and_decodes_back(docs, empty, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(vocabulary)
    coded = docs.select("doc_id", "text", bpe.encode_text("text", vocabulary).alias("ids"))
    both = bpe.encode_and_decode("text", vocabulary).alias("both")
    for row in coded.select("*", bpe.decode_ids("ids", vocabulary).alias("back"), both).collect():
        assert row["back"] == row["text"] and tuple(row["both"]) == (row["ids"], row["back"])
        if row["text"] is not None:
            assert row["ids"] == library.encode(row["text"], add_special_tokens=False).ids
    assert empty.select(bpe.encode_text("text", vocabulary)).collect() == []


def test_token_file_ids_equal_the_library_on_whole_texts(data_root, vocabulary):
    import pyarrow.parquet as pq
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(vocabulary)
    texts = [t or "" for t in [*ODD, *pq.read_table(f"{data_root}/sf0.001/documents.parquet")["text"].to_pylist()]]
    texts += ["Ünïcode ωορδς, don't. ª º ², हिन्दी", "l'été\n\n  naïve", "<|endoftext|>x<|endoftext|>"]
    for text, ids in zip(texts, token_files.tokenize(texts, vocabulary)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_files_give_back_every_document(docs, empty, vocabulary, tmp_folder):
    encode = partial(token_files.tokenize, tokenizer_json=vocabulary)
    files = token_files.write_token_files(docs, tmp_folder, encode)
    found = token_files.read_token_files(files, tmp_folder).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [None, *range(len(ODD))]
    start = 0
    for row, text in zip(found, [PROSE, *ODD]):
        ids = np.frombuffer(row["tokens"], dtype="<u4").tolist()
        assert (row["start"], ids) == (start, [*np.frombuffer(encode([text or ""])[0], dtype="<u4").tolist(), 0])
        start += len(ids)
    some = token_files.read_token_files(files, tmp_folder, only=[3]).collect()
    assert [(r["doc_id"], r["tokens"]) for r in some] == [(3, found[4]["tokens"])]
    nothing = token_files.write_token_files(empty, tmp_folder, encode)
    assert token_files.read_token_files(nothing, tmp_folder).collect() == []


def test_token_file_reader_notices_damage(docs, vocabulary, tmp_folder):
    files = token_files.write_token_files(docs.limit(5), tmp_folder, partial(token_files.tokenize, tokenizer_json=vocabulary))
    path = files.first()["path"]
    with open(path, "r+b") as file:
        data = file.read()
        table = np.frombuffer(data[-9 - 12 * int.from_bytes(data[-9:-5], "little") : -9], dtype="<u4").copy()
        table[2] ^= 1  # the first frame's checksum
        file.seek(len(data) - 9 - table.nbytes)
        file.write(table.tobytes())
    with pytest.raises(Exception, match="checksum differs"):
        token_files.read_token_files(files, tmp_folder).collect()


def test_simhash_groups_equal_brute_force(spark, docs, empty):
    rng = np.random.default_rng(1)
    base = int(rng.integers(1 << 62))
    prints = [base, base ^ 1, base ^ 7, base ^ 31, base ^ (1 << 63), *map(int, rng.integers(1 << 62, size=200))]
    prints = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {tuple(r) for r in simhash.close_pairs(table, 2).collect()}
    assert found == {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    chain = spark.createDataFrame([(n, n + 1) for n in range(20)] + [(50, 51)], "a long, b long")
    assert {r["node"]: r["label"] for r in simhash.connected(chain).collect()} == {**dict.fromkeys(range(21), 0), 50: 50, 51: 50}
    groups = by_id(simhash.near_duplicates(docs))
    assert [groups[n]["component_id"] for n in (0, 1, 2, 3, 4)] == [0, 0, 0, 3, 3]
    assert groups[None]["component_id"] == 3 and groups[0]["fingerprint"] == 0
    assert simhash.near_duplicates(empty).collect() == []


def test_contamination_finds_phrases_and_near_phrases(spark, docs, empty):
    words = PROSE.split()
    swapped = " ".join([*words[:5], words[6], words[5], *words[7:13]])
    items = spark.createDataFrame(
        [(1, " ".join(words[2:17])), (2, "line one"), (3, ""), (4, None), (5, swapped), (1, " ".join(words[2:17]))],
        "item_id long, text string",
    )
    found = by_id(decontamination.contamination(docs, items, slop=1))
    assert (found[3]["n_words"], found[3]["n_hit"], found[3]["items"], found[3]["near_items"]) == (len(words), 15, ["1"], ["5"])
    assert (found[8]["n_hit"], found[8]["items"], found[8]["contaminated"]) == (6, ["2"], True)
    assert all(found[n]["n_hit"] == 0 and not found[n]["contaminated"] for n in (0, 1, 2, 5, 6))
    assert decontamination.contamination(empty, items).collect() == []
    assert not any(r["contaminated"] for r in decontamination.contamination(docs, items.where("false")).collect())


@pytest.mark.parametrize(("text", "hidden"), [
    ("write john dot smith at mail dot example dot com today", "john dot smith at mail dot example dot com"),
    ("write jane [at] example (dot) com today", "jane [at] example (dot) com"),
    ("write jоhn@exаmple.com today", "jоhn@exаmple.com"),
    ("host one two seven dot zero dot zero dot one is up", "one two seven dot zero dot zero dot one"),
    ("call plus one five five five zero one two three four five six", "plus one five five five zero one two three four five six"),
    ("call +1 555 123 45 one two today", "+1 555 123 45 one two"),
    ("call +1 555 123 45 two-one today", "+1 555 123 45 two-one"),
    ("meet at noon, look at example.com, the dot on the i", None),
    ("one two three four, sold at 5 @ 3.50 each", None),
])
def test_disguised_personal_data_is_found_in_place(text, hidden):
    spans = pii.personal_spans(text)
    assert [text[s["start"] : s["end"]] for s in spans] == ([hidden] if hidden else [])
    assert not any(s["plain"] for s in spans)


def test_personal_data_is_masked(spark, docs):
    text = "a@b.com_x@c.org, +1 (555) 555-0100 and 10.0.0.256 or 10.0.0.1"
    table = docs.select("text").union(spark.createDataFrame([(text,)], "text string"))
    found = table.select("text", pii.mask_personal_data("text", pii.find_personal_data("text")).alias("masked")).collect()
    assert found[-1]["masked"] == "[EMAIL][EMAIL], [PHONE] and 10.0.0.256 or [IP]"
    assert all(r["masked"] == r["text"] for r in found[:-1])


def test_quality_measures_equal_brute_force(docs, empty):
    measured = quality.measures(docs)
    assert measured.columns == docs.columns
    for row in measured.collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
        found = row["quality"]
        assert (found["n_words"], found["word_chars"], found["n_repeat_words"], found["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
    assert quality.measures(empty).collect() == []


def test_url_rules_equal_brute_force(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("b.example.net", "/", "block"), ("example.net", "/en/x/", "block")]
    hosts = ["net", "example.net", "B.example.net", "a.b.example.net", "notexample.net", "example.org", "", "a..net"]
    urls = [None, "no scheme", "http://net"] + [f"http://{h}{p}" for h in hosts for p in ("/", "/en/1?q", "/en/x/1#t", "/de", "?a=/en/")]
    pages = spark.createDataFrame([*enumerate(urls), (0, None)], "page_id long, url string")
    found = url_filters.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls) + 1
    for row in found:
        host, _, path = re.match(r"(?:.*?://([^/?#]*)())?([^?#]*)", urls[row["page_id"]] or "").groups()
        host, path = (host.lower(), path) if host is not None else ("", "")
        fit = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, *(max(fit)[2:] if fit else (None, "allow")))


def test_language_model_is_a_distribution_and_learns(spark, docs, empty):
    model = language_model.train(docs)
    after = np.frombuffer(b"\xff\xff\xff\xffth", dtype=np.uint8)[1:]
    context = int.from_bytes(after.tobytes(), "big") << 8
    assert model._probability(context + np.arange(256)).sum() == pytest.approx(1, abs=1e-3)
    known, unknown = model.score([PROSE.encode(), PROSE[::-1].encode()])
    assert known > unknown
    scored = by_id(language_model.score_corpus(docs, F.lit(True)))
    assert len(scored) == len(ODD) + 1 and scored[0]["n_tokens"] == scored[1]["n_tokens"] == 1
    assert language_model.score_corpus(empty, F.lit(True)).collect() == []


def test_language_model_of_a_corpus_in_parts_equals_the_whole(docs, monkeypatch):
    monkeypatch.setattr(language_model, "SLICE_CELLS", 50)
    trains = F.coalesce(F.col("doc_id") % 3 != 1, F.lit(True))
    model = language_model.train(docs.where(trains))
    scored = by_id(language_model.score_corpus(docs, trains))
    expected = model.score([(text or "").encode() for text in ODD])
    assert [scored[n]["score"] for n in range(len(ODD))] == pytest.approx(expected.tolist(), rel=1e-5)


def test_language_model_keeps_rare_contexts_of_a_large_corpus(spark):
    letters = np.random.default_rng(3).integers(97, 123, size=(12, 125_000), dtype=np.uint8)
    texts = spark.createDataFrame([(n, row.tobytes().decode()) for n, row in enumerate(letters)], "doc_id long, text string")
    # Nearly every context occurs once, so the byte that followed it has a probability of one half.
    scored = language_model.score_corpus(texts, F.lit(True)).collect()
    assert all(r["score"] > -0.4 * letters.shape[1] for r in scored)


def test_languages_from_text_and_other_evidence(spark):
    english, german = "the cat and the dog went to the house with them", "der hund und die katze gehen mit ihnen nach haus"
    corpus = spark.createDataFrame([(n, t, lang) for n in range(30) for t, lang in ((english, "en"), (german, "de"))], "doc_id long, text string, lang string")
    profiles = language_id.language_profiles(corpus)
    rows = [(1, english, None, None), (2, german, None, None), (3, None, "de", None), (4, "", None, "de"), (5, None, None, None), (6, "中文字符文本内容测试" * 9, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, declared string, suffix string")
    found = by_id(language_id.identify(table, profiles, declared=F.col("declared"), suffix=F.col("suffix")))
    assert [found[n]["language"] for n in (1, 2, 3, 4, 6)] == ["en", "de", "de", "de", "und"]
    assert language_id.identify(table.where("false"), profiles).collect() == []


def test_toxicity_chain_on_held_out_texts(spark):
    rng = np.random.default_rng(2)
    filler = [f"word{chr(97 + a)}{chr(97 + b)}".replace("word", "") + "on" for a in range(20) for b in range(20)]
    texts = [(n, " ".join(rng.choice(filler, 30)) + (" blighter" if n % 4 == 0 else ""), int(n % 4 == 0)) for n in range(600)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    seen, held_out = table.where("doc_id < 400"), table.where("doc_id >= 400")
    toxic = F.col("toxic") == 1
    chain = toxicity.train(seen.drop("toxic"), seen.drop("text"), {"insult": toxic & F.col("text").contains("blighter"), "toxicity": toxic})
    scored = held_out.select("toxic", toxicity.category_probabilities("text", chain)["toxicity"].alias("p")).collect()
    assert all((r["p"] >= 0.5) == (r["toxic"] == 1) for r in scored)
    nothing = toxicity.train(seen.drop("toxic"), seen.drop("text").where("false"), {"toxicity": toxic})
    assert nothing.probabilities("blighter") == [0.5]


def test_toxicity_uses_every_telling_word(spark):
    # Made-up words stand for abuse: 300 of them, each in six toxic texts.
    abuse = [f"{a}{b}q" for a in "abcdefghijklmno" for b in "abcdefghijklmnopqrst"]
    rows = [(n, " ".join(abuse[(n + k * 7) % 300] for k in range(3)) if n < 600 else "plain talk", int(n < 600)) for n in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    chain = toxicity.train(table.drop("toxic"), table.drop("text"), {"toxicity": F.col("toxic") == 1})
    assert all(chain.probabilities(word)[0] > 2 * chain.probabilities("")[0] for word in abuse)


def test_host_priors_are_smoothed_level_by_level(spark):
    counts = {("a.example.org", "de"): 30, ("b.example.org", "en"): 2, ("org", "en"): 5, ("c.net", "de"): 1}
    shares = spark.createDataFrame([(*key, n) for key, n in counts.items()], "host string, text_language string, n long")
    names, base = ["de", "en"], [0.25, 0.75]
    found = {r["host"]: r["prior"] for r in language_id.host_priors(shares, names, base).collect()}
    assert found.keys() == {host for host, _ in counts}
    for host, prior in found.items():
        want, labels = base, host.split(".")
        for depth in range(1, len(labels) + 1):
            domain = ".".join(labels[-depth:])
            n = [sum(c for (h, name), c in counts.items() if name == k and f".{h}".endswith(f".{domain}")) for k in names]
            want = [(own + language_id.HOST_PRIOR * w) / (sum(n) + language_id.HOST_PRIOR) for own, w in zip(n, want)]
        assert prior == pytest.approx(np.log(want).tolist())


def test_pages_are_identified_by_all_evidence(spark, data_root):
    pages = queries.table(spark, f"{data_root}/sf0.001", "pages")
    found = {r["page_id"]: r for r in queries.page_languages(spark, f"{data_root}/sf0.001").collect()}
    declared = {r["page_id"]: r["lang"] for r in pages.selectExpr("page_id", "regexp_extract(html, 'lang=\"([a-z]+)', 1) AS lang").collect()}
    assert found.keys() == declared.keys()
    assert np.mean([found[n]["language"] == lang for n, lang in declared.items()]) > 0.9


def test_held_out_predictions_rank_texts(spark, data_root, monkeypatch):
    # Real labels: what the second model learns from must come from models that fit and tell texts apart.
    fitted, stored = [], []
    fit, keep = toxicity._fit, toxicity.pinned
    monkeypatch.setattr(toxicity, "_fit", lambda *given: fitted.extend(fit(*given)) or fitted[-len(given[3]) :])
    monkeypatch.setattr(toxicity, "pinned", lambda df: stored.append(keep(df)) or stored[-1])
    docs, labels = (queries.table(spark, f"{data_root}/sf0.1", name) for name in ("documents", "labels"))
    marks = {"quality": F.col("quality") == 1, "toxicity": F.col("toxic") == 1}
    toxicity.train(docs, labels.withColumn("text", F.lit("other")), marks)
    assert len(fitted) == 5 and all(np.abs(weights).max() < 20 for weights in fitted)
    rows = stored[-1].select("earlier0", "label0").toPandas().sort_values("earlier0")
    good = rows["label0"].to_numpy() == 1
    # The share of pairs of a good and a poor text that are in the right order.
    assert np.cumsum(~good)[good].sum() / (good.sum() * (~good).sum()) > 0.7


def test_toxicity_report_follows_the_labels(spark, tmp_folder):
    # Made-up words stand for good and for abusive texts of any language.
    rows = [(n, "lumen " * (n % 2) + "zorgel " * (n % 5 == 0) + "und so fort", n % 2, int(n % 5 == 0)) for n in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    table.select("doc_id", "text").write.parquet(f"{tmp_folder}/documents.parquet")
    table.select("doc_id", "quality", "toxic").write.parquet(f"{tmp_folder}/labels.parquet")
    found = by_id(queries.toxicity_report(spark, tmp_folder))
    assert all((found[n]["quality"] >= 0.5, found[n]["toxic"]) == (quality == 1, toxic == 1) for n, _, quality, toxic in rows)


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline

    docs = queries.table(spark, data_root + "/sf0.001", "documents")
    found = by_id(corpus_pipeline.run(spark, data_root + "/sf0.001"))
    assert 0.5 * docs.count() < len(found) < docs.count()
    assert all(r["n_tokens"] > 0 and r["decoded_sha256"] != hashlib.sha256(b"").hexdigest() for r in found.values())
    assert all(hashlib.sha256(",".join(map(str, r["ids"])).encode()).hexdigest() == r["ids_sha256"] for r in found.values())


def test_masking_runs_one_python_function_at_a_time(docs, capsys):
    import corpus_pipeline

    text = "Made up for the test: write to a@b.com"
    table = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(99, text)], "doc_id long, text string"))
    masked = corpus_pipeline.mask_personal_data(docs.sparkSession, table, "")
    masked.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    hidden = text.replace("a@b.com", "[EMAIL]")
    assert by_id(masked)[99].asDict() == {"doc_id": 99, "text": hidden, "n_chars": len(hidden)}


def test_rules_are_never_copied_more_often_than_there_are_urls():
    for urls, hosts in ((10**11, 10**6), (1000, 4), (0, 3), (5, 100), (10**6, 0)):
        sweeps = url_filters.sweep_count(urls, hosts, 20_000)
        assert 1 <= sweeps <= 80_000 and (sweeps == 1 or sweeps * hosts <= urls)


def test_cells_are_asked_for_in_proportion_to_the_corpus():
    # With a slice for every few cells, a block sends rows for the slices that it has cells in, and no more.
    cells = np.random.default_rng(4).integers(1 << 48, size=1000)
    for slices in (1, 10, 10_000, 10_000_000):
        order, present, starts = language_model._slices(cells, slices)
        assert len(present) == len(starts) + 1 <= min(slices, len(cells))
        assert sorted(order.tolist()) == list(range(1000))


def test_scores_do_not_depend_on_the_number_of_slices(docs, monkeypatch):
    trains = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True))
    whole = sorted(language_model.score_corpus(docs, trains).collect(), key=repr)
    monkeypatch.setattr(language_model, "SLICE_CELLS", 3)
    for a, b in zip(whole, sorted(language_model.score_corpus(docs, trains).collect(), key=repr), strict=True):
        assert a == b
