"""Operators over document texts against direct statements of what they return."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

from forumtone.llm import (
    decontaminate, html_text, lm_scoring, packing, quality_rules, repeated_passages, repeated_text, shared_seeds, simhash,
    token_counts,
)
from forumtone.llm.tokenizers_cache import tokenizer_path

WORDS = re.compile("[^\x20\x09-\x0D]+")
TOKENIZER = "byte_bpe_50k.json"


def table(spark, texts, ids=None):
    """Documents with columns whose names clash with those that operators add."""
    rows = list(zip(ids or range(len(texts)), texts, [7] * len(texts), ["x"] * len(texts)))
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, kept string").repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def earlier_marks(texts, ids, length):
    """Marks of symbols inside a window that also starts in a row with a smaller id."""
    first = {}
    for i, t in zip(ids, texts):
        for k in range(len(t) - length + 1 if i is not None else 0):
            first[t[k:k + length]] = min(i, first.get(t[k:k + length], i))
    for i, t in zip(ids, texts):
        marks = [False] * len(t)
        for k in range(len(t) - length + 1):
            if t[k:k + length] in first and (i is None or first[t[k:k + length]] < i):
                marks[k:k + length] = [True] * length
        yield marks


def some_ids(texts):
    """Ids out of order, with a repeated one and missing ones."""
    ids = [(i * 37) % 1000 for i in range(len(texts))]
    ids[20], ids[21], ids[-2] = ids[30], None, None
    return ids


def test_quality_measures(spark, made_up_texts):
    found = quality_rules.judge_quality(table(spark, made_up_texts)).select("doc_id", "measures.*", "kept").collect()
    assert len(found) == len(made_up_texts)
    for row in found:
        text = made_up_texts[row["doc_id"]] or ""
        words = WORDS.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if times[w] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert not row["kept"] or len(words) >= 50


def test_stop_words_are_judged_by_language(spark):
    english = "the cat sat on a mat and it was not amused by this at all " * 4
    polish = "w starym domu nad rzeką mieszkał kiedyś samotny młynarz który każdego ranka karmił ptaki chlebem i śpiewał im piosenki"
    docs = [(" ".join(f"{w}{i}" if i % 3 else w for i, w in enumerate((text * 4).split())), lang) for text, lang in [
        (english, "en"), (english, "en-GB"), (english, "pl"), (polish, "pl"), (polish, None), (polish, "en")]]
    found = quality_rules.judge_quality(spark.createDataFrame(docs, "text string, lang string").coalesce(1)).collect()
    assert [r["kept"] for r in found] == [True] * 5 + [False]
    assert [r["measures"]["n_stop_words"] is None for r in found] == [False, False, True, True, True, False]


def test_quality_filter_is_not_written_out_per_word(spark):
    long = " ".join(f"the w{i}" for i in range(30_000))
    docs = spark.createDataFrame([(long,)], "text string")
    assert docs.where(quality_rules.fits(quality_rules.RULES, quality_rules.measures(F.col("text"), F.lit("en")))).count() == 1


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, made_up_texts, name):
    path = tokenizer_path(name)
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(table(spark, made_up_texts), path).collect()}
    if name.endswith(".model"):
        import sentencepiece
        count = lambda t: len(sentencepiece.SentencePieceProcessor(model_file=path).encode(t))
    else:
        count = lambda t: len(tokenizers.Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids)
    some = range(0, len(made_up_texts), 1 if name == TOKENIZER else 6)
    assert {i: found[i] for i in some} == {i: count(made_up_texts[i] or "") for i in some}


def test_packing_keeps_every_token_once(spark, made_up_texts):
    path, size = tokenizer_path(TOKENIZER), 64
    pieces = packing.pack_documents(table(spark, made_up_texts), path, size).collect()
    model, docs, sequences = tokenizers.Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    for i, text in enumerate(made_up_texts):
        ids = b"".join(p["ids"] for p in sorted(docs[i], key=lambda p: p["start"]))
        assert np.frombuffer(ids, "<u4").tolist() == model.encode(text or "", add_special_tokens=False).ids + [0]
    for parts in sequences.values():
        parts.sort(key=lambda p: p["offset"])
        lengths = [p["length"] for p in parts]
        assert [p["offset"] for p in parts] == [sum(lengths[:k]) for k in range(len(lengths))]
        assert sum(lengths) == size or sum(lengths).bit_count() == 1


def test_sum_of_squares_level():
    packer = packing.Packer(10)
    packer.counts[[3, 4, 6]] = 1, 5, 2
    for n in (1, 2, 3, 4, 6, 7):
        squares = {h: sum(np.square(_moved(packer.counts, h, n))) for h in (0, 3, 4, 6) if h + n <= 10}
        assert squares[packer.level_for(n)] == min(squares.values())


def _moved(counts, level, n):
    after = counts.copy()
    after[level] -= level > 0
    after[level + n] += level + n < 10
    return after


def test_benchmark_passages(spark, made_up_texts, monkeypatch):
    items = [("b", " ".join(WORDS.findall(made_up_texts[8])[:25])), ("a", "One"), ("a", "ONE"), ("c", None), (None, "b c")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    pattern = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 60)  # several broadcasts
    found = decontaminate.find_contamination(table(spark, made_up_texts), benchmark)
    for row in found.collect():
        words, hit, ids = pattern.findall(lower(row["text"])), set(), set()
        for name, text in items:
            item = pattern.findall(lower(text))
            n = min(10, len(item))
            windows = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)} if n else ()
            for w in windows:
                for k in range(len(words) - n + 1):
                    if tuple(words[k:k + n]) == w:
                        hit |= set(range(k, k + n))
                        ids.add(name or "")
        assert (row["n_words"], {k for a, b in row["hit_spans"] for k in range(a, b)}, row["item_ids"]) == (len(words), hit, sorted(ids))
    left = {r["doc_id"]: r["text"] for r in decontaminate.remove_contamination(found).collect()}
    assert 3 not in left and left[0] is None and set(left) >= {0, 1, 2}
    assert decontaminate.remove_contamination(found, whole_documents=True).count() == found.where("size(hit_spans) = 0").count()


def test_repeated_passages(spark, made_up_texts, monkeypatch):
    monkeypatch.setattr(shared_seeds, "PART_BYTES", 3_000)
    ids = some_ids(made_up_texts)
    found = repeated_passages.remove_repeated_passages(table(spark, made_up_texts, ids), length=12).collect()
    words = [tuple(WORDS.findall(t or "")) for t in made_up_texts]
    expected = Counter((i, len(w), " ".join(x for x, gone in zip(w, marks) if not gone))
                       for i, w, marks in zip(ids, words, earlier_marks(words, ids, 12)))
    assert Counter((r["doc_id"], r["n_words"], r["text"]) for r in found) == expected


def test_repeated_strings(spark, made_up_texts, monkeypatch):
    monkeypatch.setattr(shared_seeds, "PART_BYTES", 3_000)
    ids = some_ids(made_up_texts)
    found = repeated_text.remove_repeated_text(table(spark, made_up_texts, ids), length=50, as_bytes=True).collect()
    texts = [(t or "").encode() for t in made_up_texts]
    expected = Counter()
    for i, t, marks in zip(ids, texts, earlier_marks(texts, ids, 50)):
        spans = sum(a and not b for a, b in zip(marks, [False, *marks]))
        expected[i, len(t), sum(marks), spans, hashlib.sha256(bytes(x for x, gone in zip(t, marks) if not gone)).digest()] += 1
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["text"]).digest()) for r in found) == expected


def test_strings_around_a_common_line(spark, monkeypatch):
    draw = np.random.default_rng(6)  # made-up texts that share one line
    letters = lambda: "".join(draw.choice(list("abcdefgh "), 60))
    line = "".join(draw.choice(list("klmnopqr "), 70))
    texts = [letters() + line + letters() for _ in range(60)]
    texts += [texts[3][20:150], texts[5][40:] + letters()]
    monkeypatch.setattr(shared_seeds, "CROWDED", 20)
    monkeypatch.setattr(shared_seeds, "PART_BYTES", 2000)
    ids = list(range(len(texts)))
    marks = earlier_marks([t.encode() for t in texts], ids, 50)
    found = repeated_text.remove_repeated_text(table(spark, texts, ids), length=50, as_bytes=True).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {i: sum(m) for i, m in zip(ids, marks)}

    own = repeated_text.Contexts([t.encode() for t in texts], 50)
    seeds, times = np.unique(own.seed, return_counts=True)
    strings = own.count.sum()
    own.split(np.isin(own.seed, seeds[times >= 20]), [t.encode() for t in texts], 50)
    copies = np.unique(own.hash, return_counts=True)[1].max()
    assert own.count.sum() == strings and np.unique(own.seed, return_counts=True)[1].max() <= max(copies, 32)


def test_crowded_seed_is_sorted_in_passes():
    draw = np.random.default_rng(1)
    contexts = [bytes(draw.integers(97, 99, 16 + n).tolist()) for n in (0, 1, 3, 7) * 40]
    counts = np.array([len(c) - 15 for c in contexts])
    ranks = draw.integers(0, 50, len(contexts))
    args = contexts, np.zeros(len(contexts), np.int64), counts, ranks, 16
    assert (repeated_text.earliest_in_bucket(*args, limit=500) == repeated_text.earliest_in_bucket(*args)).all()


def test_near_duplicate_groups(spark, made_up_texts):
    found = {r["doc_id"]: r for r in simhash.near_duplicate_groups(table(spark, made_up_texts), 4, 4).collect()}
    codes = []
    for text in made_up_texts:
        words = WORDS.findall(lower(text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        codes.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    names = list(range(len(codes)))
    for _ in codes:
        names = [min(names[j] for j in range(len(codes)) if (codes[i] ^ codes[j]).bit_count() <= 4) for i in range(len(codes))]
    assert [found[i]["fingerprint"] % 2**64 for i in range(len(codes))] == codes
    assert [found[i]["component_id"] for i in range(len(codes))] == names


@pytest.mark.parametrize("group", [64, 20_000])
def test_links_of_crowded_groups(spark, monkeypatch, group):
    monkeypatch.setattr(simhash, "GROUP", group)  # the smaller value splits groups into shards
    draw = np.random.default_rng(2)
    near = np.uint64(12345) ^ (np.uint64(1) << draw.integers(0, 64, (400, 3)).astype(np.uint64)).sum(axis=1).astype(np.uint64)
    codes = np.unique(np.concatenate((near, draw.integers(0, 2**63, 200).astype(np.uint64))))
    frame = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "fingerprint long")
    links = simhash.link_fingerprints(frame, 4).collect()
    place = lambda k: np.searchsorted(codes, np.array([r[k] for r in links], np.int64).view(np.uint64))
    a, b = np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= 4)
    start = np.arange(len(codes))
    assert (simhash.merge_labels(start.copy(), place("a"), place("b")) == simhash.merge_labels(start.copy(), a, b)).all()


def test_language_model_beats_word_frequencies(spark):
    draw = np.random.default_rng(4)  # two made-up languages: words of one text come from one of them
    texts = [" ".join(f"{'xy'[i % 2]}{w}" for w in draw.integers(0, 30, 40)) for i in range(600)]
    docs = table(spark, [*texts, None, "unknown"])
    found = lm_scoring.score_documents(docs, docs.where("doc_id < 500"))
    last = {r["doc_id"]: r for r in found.where("doc_id >= 500").collect()}
    assert last[600]["n_tokens"] == 1 and (last[601]["n_tokens"], last[601]["n_known"]) == (2, 1)
    assert sum(last[i]["score"] for i in range(500, 600)) > sum(last[i]["base_score"] for i in range(500, 600)) + 500


def test_context_tells_words_outside_the_most_frequent_apart(spark):
    draw = np.random.default_rng(5)  # made-up texts: two thousand filler words are more frequent than "left" and "right"
    filler = [" ".join(f"f{w}" for w in range(2000) for _ in range(320))]
    docs = table(spark, [" ".join(f"{x} {x}{x}" for x in draw.choice(["left", "right"], 150)) for _ in range(4)] + filler)
    words = lm_scoring.vocabulary(lm_scoring.count_words(docs))
    left, after = words.read([b"left", b"leftleft"])
    assert min(left, after) >= 2000 and len({*words.read([b"left", b"right", b"leftleft", b"unseen"])}) == 4
    model = lm_scoring.train(docs, words)
    assert len(model.w["input"]) == len(model.w["word"]) == len(words.counts) + 1
    sizes = np.diff(model.starts)
    assert sizes.sum() == len(words.counts) + 1 and sizes.max() < 5 * len(words.counts) ** 0.5


def test_every_training_document_is_learned_from(spark):
    docs = table(spark, [" ".join(f"w{i}" for _ in range(1200)) for i in range(6)])
    words = lm_scoring.vocabulary(lm_scoring.count_words(docs))._replace(tokens=10**9)  # as if they were few of many
    start = lm_scoring.GatedModel.from_counts(np.append(words.counts, 10**9 - words.counts.sum())).w["input"]
    changed = (lm_scoring.train(docs, words).w["input"] != start).any(axis=1)
    assert all(changed[words.ranks[b"w%d" % i]] for i in range(6))


def test_empty_tables(spark):
    docs = table(spark, ["x"]).where("false")
    benchmark = docs.select(F.lit("a").alias("item_id"), "text")
    path = tokenizer_path(TOKENIZER)
    for found in (
            quality_rules.judge_quality(docs), token_counts.count_tokens(docs, path), packing.pack_documents(docs, path),
            decontaminate.find_contamination(docs, benchmark), repeated_passages.remove_repeated_passages(docs),
            repeated_text.remove_repeated_text(docs), simhash.near_duplicate_groups(docs), lm_scoring.score_documents(docs, docs),
            html_text.extract_text(docs, "text")):
        assert found.count() == 0
    assert decontaminate.find_contamination(table(spark, ["a b"]), benchmark).first()["hit_spans"] == []


def test_whole_text_encoder_equals_the_tokenizer():
    """Odd texts made up for the test: marks, every kind of white space, special strings and very long runs."""
    from tokenizers import Tokenizer

    from forumtone.llm.tokenizers_cache import packed, text_encoder, tokenizer_path

    draw = random.Random(9)
    parts = ["a", "The", " of", " ", "   ", "\n", "\t", "'s", "'ll", "1", "é", "漢字", "!", "<|endoftext|>", "　", "\xa0", "\r\n", "\x00", "́", "😀"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 15))) for _ in range(3000)]
    texts += ["a" * 200_000, " " * 200_000 + "x", "\n " * 50_000, "ab1!" * 50_000]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = tokenizer_path(name)
        model, encode = Tokenizer.from_file(path), text_encoder(path)
        assert [encode(t) for t in texts] == [packed(model.encode(t, add_special_tokens=False).ids) for t in texts], name
