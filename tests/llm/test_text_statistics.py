"""Token alignment, text rules and collocations on small rows made up for the tests, compared with plain versions."""

import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedloom.llm import collocations, pieces, text_rules, token_alignment
from feedloom.llm.columns import stored

SCHEMA = "doc_id long, text string, lang string, id string, n long, pair string"
ODD = [" ", "  ", "▁", "a", "the", "\n", "é", "漢", "　", "</s>", "<|endoftext|>", "😀", "\x00", "\t", "'s", "12", "...", "\xa0"]


def documents(spark, texts, langs=None):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, lang, "x", 7, "y") for i, (t, lang) in enumerate(zip(texts, langs or [None] * len(texts), strict=True))], SCHEMA)


def odd_texts(seed, number):
    rng = random.Random(seed)
    return [None, "", *("".join(rng.choices(ODD, k=rng.randint(0, 12))) for _ in range(number))]


def plain_alignment(texts):
    """What the links of each text are by encoding it whole."""
    a, b = Tokenizer.from_file(token_alignment.default_byte_bpe()), SentencePieceProcessor(model_file=pieces.default_model())
    a.encode_special_tokens, alphabet, rows = True, token_alignment.byte_level_alphabet(), []
    for text in texts:
        ids = a.encode(f" {text}", add_special_tokens=False).ids if text else [], b.encode(text or "")
        parts = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids[0]], [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]
        groups = []
        if text and {b"".join(x) for x in parts} == {f" {text}".encode()}:
            ends, at = [list(accumulate(map(len, x))) for x in parts], (0, 0)
            for end in sorted(set(ends[0]) & set(ends[1])):
                to = tuple(x.index(end) + 1 for x in ends)
                groups.append([x[i:j] for x, i, j in zip(ids, at, to, strict=True)])
                at = to
        rows.append(groups)
    return rows


@pytest.mark.parametrize("block", [1_000_000, 40])
def test_links_equal_those_of_whole_texts(spark, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block)
    monkeypatch.setattr(token_alignment, "BATCH_TEXTS", 30)
    texts = [*odd_texts(3, 200), "a lone  word ", "the the unbelievable théâtre, unbelievable " * 30, "x" * 3000]
    expected = plain_alignment(texts)
    links = [Counter((x, y) for one, other in groups for x in one for y in other) for groups in expected]
    held = Counter(pair for found in links for pair in found)
    most = {}
    for (x, _), n in held.items():
        most[x] = max(most.get(x, 0), n)
    aligned = stored(token_alignment.align_tokenizers(documents(spark, texts), token_alignment.default_byte_bpe(), pieces.default_model()), "test")
    rows = token_alignment.count_links(aligned).orderBy("doc_id").collect()
    for row, groups, found in zip(rows, expected, links, strict=True):
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups) or None
        sizes = sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(found.values())
        weights = sum(n for pair, n in found.items() if held[pair] == most[pair[0]]), sum(n * held[pair] for pair, n in found.items())
        assert (row["groups"], row["n_a"], row["n_b"], row["n_groups"], row["n_links"], row["n_best"], row["count_sum"]) == (written, *sizes, *weights)


def test_rule_figures_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n ", "a b c d e f g h i j", "one two\none two\n\n \none two ", "é# *漢 |" * 4]
    texts += ["".join(rng.choices(["a ", "b ", "c\n", "d\t", "A ", "# "], k=rng.randint(5, 60))) for _ in range(80)]
    rows = text_rules.judge_texts(documents(spark, texts), text_rules.ngram_weights(documents(spark, texts), documents(spark, texts).limit(0))).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), (text or "").split("\n")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) for k in range(5) if windows[tuple(words[i : i + 5])] > 1}
        again = sum(1 for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i])
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated), failed, not failed)
        assert tuple(row[x] for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")) == expected


def test_trusted_ids_are_bounded_and_the_same_on_every_run(spark):
    ids = spark.range(20_000).union(spark.range(20_000)).selectExpr("IF(id = 7, NULL, id) AS doc_id")
    assert [part.count() for part in text_rules.id_parts(ids, "doc_id", 30_000)] == [19_999]
    some = [[{r[0] for r in part.collect()} for part in text_rules.id_parts(rows, "doc_id", 2_000)] for rows in (ids, ids.repartition(7))]
    assert some[0] == some[1] and all(1_800 < len(part) < 2_200 for part in some[0])
    assert sorted(n for part in some[0] for n in part) == [n for n in range(20_000) if n != 7]


def test_every_trusted_text_is_learned_from(spark):
    docs = documents(spark, [f"common word{i}" for i in range(300)])
    trusted = docs.where("doc_id % 3 > 0").select("doc_id")
    whole = text_rules.ngram_weights(docs, trusted)
    assert (text_rules.ngram_weights(docs, trusted, "doc_id", "text", 120) == whole).all()


def test_texts_unlike_the_trusted_ones_are_dropped(spark):
    rng = random.Random(6)
    good, bad = ([f"{kind}{n}" for n in range(200)] for kind in ("word", "junk"))
    texts = [" ".join(rng.choices(bad if i % 4 == 0 else good, k=60)) for i in range(400)]
    docs = documents(spark, texts)
    weights = text_rules.ngram_weights(docs, docs.where("doc_id % 4 = 1").select("doc_id"))
    assert {(r["doc_id"] % 4 == 0, r["kept"]) for r in text_rules.judge_texts(docs, weights).collect()} == {(True, False), (False, True)}


def plain_collocations(texts, langs, least, most):
    counts, total = Counter(), Counter()
    for text, lang in zip(texts, langs, strict=True):
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    rows = {}
    for (lang, *words), a in counts.items():
        inside = any(100 * n >= 50 * a and n >= least for (other, *longer), n in counts.items() if other == lang and len(longer) == 3 and len(words) == 2 and words in (longer[:2], longer[1:]))
        if len(words) > 1 and a >= least and not inside:
            score, k = min((10**6 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words)))
            rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    return [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score) for lang in rows for rank, (score, a, phrase, left, right) in enumerate(sorted(rows[lang])[:most], 1)]


@pytest.mark.parametrize("shard", [4_000_000, 300])
def test_collocations_match_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard)
    rng = random.Random(7)
    words = ["New", "york", "city", "é", "漢", "a", "b", "c", ". ", ", ", "\n", "\t", "d'e"]
    texts = [None, "", " . ", *(" ".join(rng.choices(words, weights=range(1, 14), k=rng.randint(0, 40))) for _ in range(150))]
    texts += ["new york city hall"] * 12
    langs = [rng.choice(["en", "fr", None]) for _ in texts]
    got = collocations.collocations(documents(spark, texts, langs), most=25)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(plain_collocations(texts, langs, 10, 25))


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert token_alignment.count_links(stored(token_alignment.align_tokenizers(docs, token_alignment.default_byte_bpe(), pieces.default_model()), "test")).count() == 0
    assert text_rules.judge_texts(docs, text_rules.ngram_weights(docs, docs)).count() == 0
    assert collocations.collocations(docs).count() == 0 and collocations.collocations(documents(spark, [None, ""])).count() == 0
