"""Operators on documents: against direct computations, exact round trips and odd rows."""

import collections
import os
import random
import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import language_id, packing, piece_transducer, quality_classifier, quality_rules, secrets
from tessera.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, value string, size string"
ODD = [None, "", " \n\t ", "One", "one", "two words", "é ü ß", "x " * 3000, "x " * 3000]
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts):
    """Rows with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "v", "s") for i, t in enumerate(texts)], SCHEMA)


def prose(rng, words, vocabulary=2000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def near_copies(seed=3):
    """Bases with copies at edit rates around the limit, a shared passage, and exact copies."""
    rng, texts = random.Random(seed), list(ODD)
    passage = prose(rng, 60)
    for _ in range(12):
        base = prose(rng, rng.randrange(5, 200)).split()
        for rate in (0, 0, 0.01, 0.02, 0.03, 0.05, 0.1):
            texts.append(" ".join(w if rng.random() > rate else "edit" + str(rng.random()) for w in base))
    texts += [passage + " " + prose(rng, n) for n in (0, 3, 5, 10, 50, 100, 200) for _ in range(12)]
    return texts


def expected_components(texts, width, percent):
    sets = []
    for t in texts:
        w = [x.lower() for x in WORDS.findall(t or "")]
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    component = list(range(len(texts)))

    def find(i):
        while component[i] != i:
            i = component[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                component[high] = low
    return {i: (len(sets[i]), find(i)) for i in range(len(texts))}


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates(spark, width):
    texts = near_copies()
    got = near_duplicates(documents(spark, texts), width=width).collect()
    want = expected_components(texts, width, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_of_one_template(spark, monkeypatch):
    """Many texts just below the limit from one another; without hubs, the full comparison alone finds the links."""
    monkeypatch.setattr("tessera.llm.near_duplicates.HUBS", 0)
    rng = random.Random(5)
    base = prose(rng, 150).split()
    texts = [" ".join(f"edit{rng.random()}" if rng.random() < 0.022 else w for w in base) for _ in range(300)]
    want = expected_components(texts, 5, 80)
    assert len({c for _, c in want.values()}) > 20
    got = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_near_duplicates_with_rarer_passages(spark):
    """Extended copies of widespread texts, whose added passages are rarer than what they share with the originals."""
    rng, texts = random.Random(9), []
    for _ in range(10):
        base, passage = prose(rng, 300, 10 ** 6), prose(rng, 170, 10 ** 6)
        texts += [base, f"{base} {passage}", f"{passage} {prose(rng, 200, 10 ** 6)}", *(f"{base} {i}" for i in range(3))]
    want = expected_components(texts, 5, 60)
    assert len({c for _, c in want.values()}) == 20
    got = near_duplicates(documents(spark, texts), percent=60).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_near_duplicates_without_ids_or_rows(spark):
    rows = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c"), (3, "a b c"), (4, "A B C")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(rows).collect())
    assert got == [(0, 0, True), (0, 0, True), (3, 3, True), (3, 3, True), (4, 3, False)]
    assert near_duplicates(rows.where("doc_id = 9")).count() == 0


def test_quality_measures(spark):
    rng = random.Random(1)
    texts = [*ODD, "a b c a b c a b c", "l one\nl one\n\n \nl one\nl two", "#tag *x* $1 %2 &3 |<>|",
             *(prose(rng, n, 12) for n in (3, 60, 300))]
    got = {r.doc_id: r for r in quality_rules.quality_rules(documents(spark, texts)).collect()}
    for i, t in enumerate(texts):
        t = t or ""
        w = WORDS.findall(t)
        windows = list(zip(w, w[1:], w[2:]))
        seen = collections.Counter(windows)
        repeated = len({j + k for j, x in enumerate(windows) if seen[x] > 1 for k in range(3)})
        lines = [x for x in t.split("\n") if WORDS.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(t.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(w) < 50 or 100 * repeated > 50 * len(w))
        assert not (r.kept and r.base_failed)


def test_secrets(spark):
    """The credentials are made up for this test."""
    key = "AKIA" + "ABCDEFGH12345678"
    texts = [*ODD, f"é password: hunter2hunter2, {key}.", "token=short api_key = 'abcdefgh12'", "password:token:abcdefghij",
             "PassWord=" + "0f" * 20 + " and " + "a1" * 16, "AKIASHORT", "see wJalrXUtnFEMIaK7MDENGbPxRfiCYzq8 there",
             "internationalization_of_everything_here"]
    model = secrets.random_string_model(documents(spark, ["the internationalization of everything and there"] * 50))
    found = secrets.secret_spans(documents(spark, texts), model)
    got = {r.doc_id: r for r in found.select("doc_id", secrets.span_names(F.col("secrets")).alias("names"), secrets.redacted(
        F.col("text"), F.col("secrets")).alias("clean")).collect()}
    n = len(ODD)
    assert all(got[i].names == "" and got[i].clean == t for i, t in enumerate(ODD))
    assert got[n].names == "assign:2:26,access:28:48" and got[n].clean == "é [SECRET], [SECRET]."
    assert got[n + 1].names == "assign:12:33"
    assert got[n + 2].names == got[n + 4].names == got[n + 6].names == ""
    assert got[n + 3].names == "assign:0:49,hex:9:49,hex:54:86" and got[n + 3].clean == "[SECRET] and [SECRET]"
    assert got[n + 5].names == "random:4:36"


def test_random_strings_beside_other_secrets(spark):
    """The credentials are made up for this test."""
    key = "wJalrXUtnFEMIaK7MDENGbPxRfiCYzq8"
    texts = ["0f" * 16 + "/" + key, "AKIA" + "ABCDEFGH12345678" + "/" + key, key + "/" + "0f" * 16 + "/" + key, "0f" * 16 + "/short"]
    model = secrets.random_string_model(documents(spark, ["the internationalization of everything and there"] * 50))
    found = secrets.secret_spans(documents(spark, texts), model)
    got = {r.doc_id: r for r in found.select("doc_id", secrets.span_names(F.col("secrets")).alias("names"), secrets.redacted(
        F.col("text"), F.col("secrets")).alias("clean")).collect()}
    assert [got[i].names for i in range(4)] == ["hex:0:32,random:32:65", "access:0:20,random:20:53",
                                                "random:0:33,hex:33:65,random:65:98", "hex:0:32"]
    assert not any(key in r.clean for r in got.values())


def test_packing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(2)
    texts = [*ODD, "It's  John's <|endoftext|> END, (yes)... 3.14 ÉCOLE!", *(prose(rng, rng.randrange(400)) for _ in range(60))]
    pieces = packing.tokenized(documents(spark, texts), path, most=512)
    placed = packing.pack_best_fit(pieces, 512).collect()
    tokenizer, ids = Tokenizer.from_file(path), collections.defaultdict(list)
    for r in sorted(placed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids) <= 512
        ids[r.doc_id] += r.ids
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    filled = collections.defaultdict(int)
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 512 and len(filled) <= -(-sum(filled.values()) // 512) + 1
    assert packing.pack_best_fit(pieces.where("doc_id < 0"), 512).count() == 0


def token_bytes(tokenizer, texts):
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_words_of_letters_take_the_short_way_to_their_tokens():
    coder = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer, coder.tokenizer = coder.tokenizer, mock.Mock(wraps=coder.tokenizer)
    texts = ["Élan vital, été; naïf.", "ÉLAN Été... Жук ΣΑΣ", "vital"]
    assert list(coder.encode(pa.array(texts))) == token_bytes(tokenizer, texts)
    normalised = [w for call in coder.tokenizer.encode_batch_fast.call_args_list for w in call.args[0]]
    assert sorted(normalised) == [",", ".", "...", ";"]


def test_word_tokens_equal_those_of_whole_texts(monkeypatch):
    """Made-up texts of letters, marks and special tokens, over many parts and with few words remembered."""
    monkeypatch.setattr(packing, "TEXT_BYTES", 2000)
    coder = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 50)
    letters, rng = [chr(x) for x in range(0x61, 0x482) if coder.WORD.match(chr(x))], random.Random(7)
    parts = [*"aAbZ09  \n\t.,'`^~!<|>-_=", "'s", "'RE", "\u0300", "\u0307", "\u0338", "×", "İ", "ς", "\u3000", "\x85", "\x1c",
             "\0", "日", "½", "🙂", "<|endoftext|>", "<|ENDOFTEXT|>", *rng.sample(letters, 20)]
    texts = [*ODD, "Hello <|endoftext|> World", *(f"{x} a{x}b {x}. {x}{x}' {x}'s 1{x}. .{x}" for x in letters),
             *("".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(3000))]
    assert list(coder.encode(pa.array(texts))) == token_bytes(coder.tokenizer, texts)
    assert list(coder.encode(pa.array(texts)[5:9])) == token_bytes(coder.tokenizer, texts[5:9])
    assert list(coder.encode(pa.array([], pa.string()))) == []


def test_best_fit_plan_places_every_piece_once():
    rng = random.Random(4)
    for _ in range(50):
        counts = {rng.randrange(1, 51): rng.randrange(1, 40) for _ in range(12)}
        plan, room = packing.plan_best_fit(counts, 50), collections.defaultdict(list)
        for length, count in counts.items():
            own = [p for p in plan if p[0] == length]
            for rank in range(count):
                _, first, sequence, each, offset = [p for p in own if p[1] <= rank][-1]
                room[sequence + (rank - first) // each].append((offset + (rank - first) % each * length, length))
        for places in room.values():
            ends = np.cumsum([0, *(n for _, n in sorted(places))])
            assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 50


def test_pieces(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(5)
    texts = [*ODD, "  Hello  wor\nld\t é ½ ", "日本語 テスト 🙂", "int main() {\n    return 0;\n}", "\n\n  \n",
             *("".join(rng.choice("aabcdeghinorst  .,é\n") for _ in range(300)) for _ in range(40))]
    expected = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in piece_transducer.encode_pieces(documents(spark, texts), path).collect():
        assert r.ids == expected.encode(texts[r.doc_id] or "") and r.round_trip


def labelled(spark, rows=600):
    """Invented texts in two languages, of which some are shouted or repeat themselves."""
    rng, out = random.Random(6), []
    parts = {"aa": ["the", "ing", "and", "ou", "st"], "bb": ["zu", "ei", "ch", "ung", "kä"]}
    for i in range(rows):
        lang = rng.choice(list(parts))
        words = ["".join(rng.choices(parts[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(20, 200))]
        good = rng.random() < 0.7
        text = " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)
        out.append((i, text, lang, int(good)))
    return spark.createDataFrame(out, "doc_id long, text string, lang string, quality int")


def test_quality_classifier(spark):
    rows = labelled(spark)
    model = quality_classifier.train_quality(rows.where("doc_id < 400"))
    held = quality_classifier.score_quality(rows.where("doc_id >= 400"), model).join(rows, "doc_id")
    assert held.where("(score >= 0.5) = (quality = 1)").count() >= 190
    odd = quality_classifier.score_quality(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    untrained = quality_classifier.train_quality(rows.where("doc_id < 0"))
    assert quality_classifier.score_quality(rows, untrained).count() == 600


def test_attention_gradients():
    rng = np.random.default_rng(0)
    x, starts, y = rng.normal(size=(9, quality_classifier.FEATURES)), np.array([0, 2, 3]), np.array([1.0, 0, 1])
    model = quality_classifier.PassageAttention.fresh(x, 0.5)

    def loss():
        p = model.run(x, starts)[0]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    slopes = model.run(x, starts, y)[1]
    for name, slope in slopes.items():
        place = tuple(n // 2 for n in np.shape(model.weights[name]))
        before = model.weights[name]
        changed = []
        for step in (1e-5, -1e-5):
            model.weights[name] = before.copy()
            model.weights[name][place] += step
            changed.append(loss())
        model.weights[name] = before
        assert np.isclose((changed[0] - changed[1]) / 2e-5, np.asarray(slope)[place], atol=1e-6), name


def test_language_id(spark):
    rows = labelled(spark)
    model = language_id.train_languages(rows.where("doc_id < 400"))
    held = language_id.identify_languages(rows.where("doc_id >= 400"), model).join(rows, "doc_id")
    assert held.where("lang_pred = lang").count() == 200
    odd = {r.doc_id: r for r in language_id.identify_languages(documents(spark, [*ODD, "12 + 3!"]), model).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {0, 1, 2, len(ODD)}
    none = language_id.train_languages(rows.where("doc_id < 0"))
    assert {r.lang_pred for r in language_id.identify_languages(rows, none).collect()} == {"und"}


def test_texts_in_no_learnt_language(spark):
    """Invented texts: clean ones stay familiar however short, other languages and noise do not."""
    rows, rng = labelled(spark), random.Random(8)
    model = language_id.train_languages(rows.where("doc_id < 400"))
    own = rows.where("doc_id >= 400 and quality = 1")
    for size in (6, 20, 60, 100_000):
        cut = own.withColumn("text", F.substring("text", 1, size))
        assert language_id.identify_languages(cut, model).where("not familiar").count() == 0, size
    others = ["Rząd ogłosił wczoraj nową ustawę, która dotyczy wszystkich obywateli kraju.",
              "Правительство вчера объявило о новом законе для всех граждан страны.",
              "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=200)), "12 + 3!", None]
    assert language_id.identify_languages(documents(spark, others), model).where("familiar").count() == 0


def test_rare_languages_are_learnt(spark):
    """A language of five invented texts among 2,000, learnt from a sample of about 50."""
    rare = spark.createDataFrame([(5000 + i, "qix vox zaq wyx " * 20, "cc", 1) for i in range(5)], "doc_id long, text string, lang string, quality int")
    rows = labelled(spark, 2000).unionByName(rare)
    model = language_id.train_languages(rows, 50)
    assert model.languages == ["aa", "bb", "cc"]
    assert {r.lang_pred for r in language_id.identify_languages(rare, model).collect()} == {"cc"}
