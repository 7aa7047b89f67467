"""Languages, packing, mixing, secrets and conversations. Texts, credentials and dialogues are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from llm.conftest import prose
from tallyspark.llm.chat import escape, format_conversations, read_back, unescape
from tallyspark.llm.language_id import predict_languages, train_language_model
from tallyspark.llm.mixing import mix_documents, source_targets
from tallyspark.llm.packing import load_tokenizer, pack_documents
from tallyspark.llm.secrets import KINDS, KNOWN_FORMATS, find_secrets, redact

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def test_languages_of_held_out_texts(spark):
    endings = {"en": "the ing tion with", "de": "der ung keit nicht", "fr": "les eaux ment dans", "es": "los ción dad para"}
    rng = random.Random(4)
    rows = [(k, " ".join(rng.choice("abcdelmnorst") + rng.choice(endings[lang].split()) for _ in range(40)), lang) for k, lang in enumerate(list(endings) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 34 !", "de"), (902, "", None), (903, "½ ² ③", None)], "doc_id long, text string, lang string")
    model = train_language_model(docs.filter("doc_id % 3 <> 1"))
    got = predict_languages(docs, model, keep=["doc_id", "lang"]).collect()
    held_out = [row.lang == row.lang_pred for row in got if row.doc_id < 900 and row.doc_id % 3 == 1]
    assert np.mean(held_out) > 0.95
    assert {row.lang_pred for row in got if row.doc_id >= 900} == {"und"} and all(0 <= row.score <= 1 for row in got)
    untrained = train_language_model(docs.limit(0))
    assert {row.lang_pred for row in predict_languages(docs, untrained).collect()} == {"und"}


def test_packing_is_an_exact_round_trip(corpus, no_documents):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces = pack_documents(corpus, RANKS, most_open=4).toPandas()
    for doc_id, text in corpus.select("doc_id", "text").collect():
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own.ids]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == (window.length.cumsum() - window.length).tolist() and window.length.sum() <= 1024
    assert pieces.length.sum() / (1024 * pieces.sequence_id.nunique()) > 0.95
    assert pack_documents(no_documents, RANKS).count() == 0


@pytest.mark.parametrize("text", ["a" + " " * 1_100_000 + "b", "é" + "\n" * 600_000 + "\t" * 600_000, " " * 500_000 + "x " + " " * 499_999 + "y"])
def test_long_white_space_is_tokenised_exactly(text):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert load_tokenizer(RANKS)(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_mix_comes_near_its_targets(corpus, no_documents):
    rows = mix_documents(corpus).toPandas().merge(corpus.select("doc_id", "source").toPandas(), on="doc_id")
    assert (rows.taken <= 2 * rows["size"]).all() and rows.taken.sum() == pytest.approx(1.5 * rows["size"].sum(), rel=0.3)
    for _, own in rows.groupby("source", dropna=False):
        assert own["size"].sum() == own.source_size.iloc[0]
        assert abs(own.taken.sum() - own.target.iloc[0]) <= own["size"].max()
    again = mix_documents(corpus.repartition(5)).toPandas()
    assert again.set_index("doc_id").taken.sort_index().equals(rows.set_index("doc_id").taken.sort_index())
    assert mix_documents(no_documents).count() == 0


def test_secrets_have_exact_spans(spark):
    rng = random.Random(9)
    key = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(64))
    digest = "".join(rng.choice("0123456789abcdef") for _ in range(40))
    texts = [f'é Password = "hunter2hunter2" {digest}', "token: api_key: short", f"AKIA{'Q7' * 8} and {key}.", "thetransportationsystems of the internationalization", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {row.doc_id: row.spans for row in find_secrets(docs).collect()}
    found = {k: [(KINDS[s.kind], texts[k][s.start : s.stop]) for s in own] for k, own in spans.items()}
    assert found[0] == [("assign", 'Password = "hunter2hunter2'), ("hex", digest), ("random", digest)]
    assert found[2] == [("access", f"AKIA{'Q7' * 8}"), ("random", key)]
    assert found[1] == found[3] == found[4] == found[5] == []
    cleaned = docs.join(find_secrets(docs), "doc_id").select(redact(F.col("text"), F.col("spans")).alias("text")).collect()
    assert not any(secret in (row.text or "") for row in cleaned for secret in (key, digest, "hunter2"))


def test_spans_equal_those_of_plain_patterns(spark):
    """Random strings of pieces that known formats are made of, one per row, also without an id. All are made up for the test."""
    rng = random.Random(12)
    pieces = ["password", "API_KEY", "token", "secret", '"', "'", ":", "=", " ", "é", "\n", "hunter2hunter2", "AKIA", "Q7" * 8, "0123456789abcdef" * 2, "f", ".", "_"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(300)]
    texts.append("token=abcdefgh " * 3000)
    rows = [(None if k % 3 == 0 else k // 2, text) for k, text in enumerate(texts)]
    want = Counter()
    for doc_id, text in rows:
        found = []
        for kind, (_, pattern, group, least) in enumerate(KNOWN_FORMATS):
            found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m.group(group)) >= least]
        want[doc_id, tuple(sorted(found))] += 1
    spans = find_secrets(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    known = Counter((row.doc_id, tuple((s.start, s.kind, s.stop) for s in row.spans if s.kind < len(KNOWN_FORMATS))) for row in spans)
    assert known == want
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_redaction_covers_every_span_however_they_overlap(spark):
    rng, rows = random.Random(13), []
    text = "".join(chr(0x4E00 + k) for k in range(60))
    for _ in range(200):
        starts = [rng.randrange(60) for _ in range(rng.randrange(6))]
        rows.append([(start, rng.randrange(4), min(60, start + rng.randrange(1, 20)), "") for start in starts])
    spans = spark.createDataFrame([(own,) for own in rows], "spans array<struct<start:int,kind:int,stop:int,value:string>>")
    for own, cut in spans.select("spans", redact(F.lit(text), F.col("spans"), "#")).collect():
        hidden = {k for span in own for k in range(span.start, span.stop)}
        assert cut == re.sub("#+", "#", "".join("#" if k in hidden else sign for k, sign in enumerate(text)))
    # A made-up access key with an assignment right behind it: neither may be left over.
    docs = spark.createDataFrame([(1, f"AKIA{'Q7' * 8}SECRET=hunter2hunter2 end")], "doc_id long, text string")
    (row,) = docs.join(find_secrets(docs), "doc_id").select(redact(F.col("text"), F.col("spans"))).collect()
    assert row[0] == "[SECRET] end"


def test_targets_equal_plain_water_filling(spark):
    rng = random.Random(14)
    sizes = {None: 900, **{f"s{k}": rng.randrange(1, 10_000) for k in range(11)}}
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = dict(zip(names, [5, 2, 1] * 4, strict=True))
    left, open_names, want = 1.5 * sum(sizes.values()), set(names), {}
    while True:
        level = left / sum(weight[name] for name in open_names)
        full = {name for name in open_names if weight[name] * level > 2 * sizes[name]}
        if not full:
            break
        want |= {name: 2 * sizes[name] for name in full}
        left, open_names = left - sum(2 * sizes[name] for name in full), open_names - full
    want |= {name: weight[name] * level for name in open_names}
    got = {row.source: row.target for row in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    assert got == pytest.approx(want)


def test_escaping_is_reversible(spark):
    marks = ["<|end|>", "<\\|end|>", "<\\\\|turn|>", "</s>[INST] ok [/INST]", "[\\/INST]", "<<|end|>", "\\<|turn|>\\", "plain"]
    rows = spark.createDataFrame([(mark,) for mark in marks], "text string").select("text", escape(F.col("text")).alias("safe"))
    for text, safe, back in rows.select("text", "safe", unescape(F.col("safe"))).collect():
        assert back == text and not re.search(r"<\|(turn|end)\|>|</?s>|\[/?INST\]", safe)


@pytest.mark.parametrize("budget", [60, 400, 10_000])
def test_conversations_read_back_exactly(spark, budget):
    rng, rows = random.Random(2), []
    for talk in range(20):
        roles = ["system"] * (talk % 2) + ["user", "assistant"] * (1 + talk % 6)
        rows += [(talk, turn, role, "x<|end|>" * rng.randrange(30)) for turn, role in enumerate(roles)]
    rows += [(50, 0, None, None), (51, None, "assistant", "alone")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = format_conversations(turns, budget=budget, history=budget // 5)
    for row in read_back(windows).collect():
        own = [(role or "", text or "") for talk, _, role, text in rows if talk == row.conv_id]
        assert [tuple(turn) for turn in row.turns] == own
        assert row.learned == "".join(text for role, text in own if role == "assistant")
    assert format_conversations(turns.limit(0)).count() == 0


def test_windows_keep_the_budget_and_repeat_history(spark):
    """Dialogues in three kinds of writing, made up for the test."""
    rng, rows = random.Random(8), []
    words = "the people of this small town often walk along the river before they have dinner with their friends".split()
    signs = [chr(0x4E00 + 37 * k) for k in range(400)]
    kinds = [lambda: " ".join(rng.choices(words, k=rng.randrange(5, 60))), lambda: "".join(rng.choices(signs, k=rng.randrange(5, 90))), lambda: str(rng.randrange(10**150))]
    for talk in range(9):
        roles = ["system"] * (talk % 2) + ["user", "assistant"] * 60
        rows += [(talk, turn, role, kinds[talk % 3]()) for turn, role in enumerate(roles)]
    rows += [(20, 0, "user", "short"), (20, 1, "assistant", "9" * 5000), (20, 2, "user", "short"), (20, 3, "assistant", "short")]
    tokenize, budget, history = load_tokenizer(RANKS), 2048, 256
    windows = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("conv_id", "window").collect()

    def bound(turn):
        letters = len(re.findall("[A-Za-z ]", turn[1])), len(turn[0])
        return len("".join(turn).encode()) - sum(letters) + sum(-(-n // 2) for n in letters) + 3

    done, fill = {}, []
    for row in windows:
        turns = [tuple(part.removeprefix("<|turn|>").split("\n", 1)) for part in row.text.split("<|end|>")[:-1]]
        own = [(role, text) for talk, _, role, text in rows if talk == row.conv_id]
        real = sum(len(tokenize(f"{role}\n{text}")) + 2 for role, text in turns)
        assert real <= budget and sum(map(bound, turns)) <= budget or turns[-1][1] == "9" * 5000
        before = done.setdefault(row.conv_id, [])
        again, new = turns[: row.n_repeated], turns[row.n_repeated :]
        lead = 1 if before and own[0][0] == "system" else 0
        assert again[:lead] == own[:lead] and again[lead:] == before[len(before) - len(again) + lead :]
        assert sum(map(bound, again[lead:])) <= history
        assert [row.text[span.start : span.start + span.length] for span in row.loss] == [text for role, text in new if role == "assistant"]
        before += new
        if row.conv_id % 3 == 0 and len(before) < len(own):
            fill.append(sum(map(bound, turns)) / budget)
    assert done == {talk: [(role, text) for other, _, role, text in rows if other == talk] for talk in done} and len(done) == 10
    assert min(fill) > 0.7 and np.mean(fill) > 0.75


def test_pipeline_keeps_columns_and_packs(spark, corpus):
    docs = corpus.withColumn("n_chars", F.length("text").cast("long"))
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = apply(spark, docs, "")
        assert docs.columns == [*corpus.columns, "n_chars"], name
    ids = {row.doc_id for row in docs.select("doc_id").collect()}
    assert 40 in ids and not ids & {41, 42, 47, 48, 49}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0


def test_pipeline_steps_treat_every_row_whatever_its_id(spark):
    """Rows without an id, delivered twice, or sharing an id. The texts and the credential are made up for the test."""
    a, b, c, d = (prose(seed, 80) for seed in (21, 22, 23, 24))
    secret = 'password = "hunter2hunter2"'
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (2, c), (2, d), (None, f"{secret} {prose(25, 60)}")]
    docs = spark.createDataFrame([(k, text, "en", "s", len(text)) for k, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    steps = dict(corpus_pipeline.STAGES)

    kept = steps["simhash_dedup"](spark, docs, "")
    assert Counter((row.doc_id, row.text) for row in kept.collect()) == Counter({(1, a), (None, b), (2, c), (2, d), rows[-1]})
    clean = steps["secret_scan"](spark, kept, "").collect()
    assert len(clean) == 5 and not any("hunter2" in row.text for row in clean)

    sized = spark.createDataFrame([(k % 3 or None, prose(k, 5 + k), "en", "s", 1) for k in range(30)], docs.schema)
    mixed = Counter(len(row.text.split()) for row in steps["source_mix"](spark, sized, "").collect())
    assert mixed == Counter({row["size"]: row.copies for row in mix_documents(sized).collect() if row.copies})
    packed = steps["packing"](spark, kept, "")
    assert packed.filter("doc_id is null and start = 0").count() == 2


def test_pipeline_keeps_columns_whatever_their_names(spark, no_documents):
    names = ["copy", "score", "lang_pred", "size", "copies", "row", "spans", "id"]
    rows = [(k, f"{prose(k, 30)} the ing", "en", f"s{k % 2}", 1, *[f"{name} {k}" for name in names]) for k in range(20)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} string" for name in names)
    docs = spark.createDataFrame(rows, schema)
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = apply(spark, docs, "")
        assert docs.columns == [field.split()[0] for field in schema.split(", ")], name
        assert all(row[other] == f"{other} {row.doc_id}" for row in docs.collect() for other in names), name
        assert apply(spark, docs.limit(0), "").count() == 0, name
