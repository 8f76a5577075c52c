"""Identifiers found through one another, texts of many megabytes, and digests of formatted chats.

All personal data and chat turns below are made up for the tests.
"""

import hashlib
import os
import resource

import numpy as np
from pyspark.sql import functions as F

from swellgrid.llm import chat_format, language, personal_data


def _masked(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    return [r.text for r in personal_data.mask(docs).orderBy("doc_id").collect()]


def test_discovered_identifiers_qualify_further_patterns(spark):
    calls = [f"please call me at +1 (212) 555-01{i:02d} today" for i in range(40)]
    both = [f"please call me at 212/555/01{i:02d} today or just ring 212/555/01{i:02d} tonight" for i in range(6)]
    only_there = "you can just ring 212.555.0199x tonight"
    clean = [f"storage lot 77{i}1234{i} stands empty" for i in range(8)]
    masked = _masked(spark, [only_there, *both, *clean, *calls])
    assert masked[0] == "you can just ring [PHONE] tonight"
    assert masked[1:7] == ["please call me at [PHONE] today or just ring [PHONE] tonight"] * 6
    assert masked[7:15] == clean


def test_mixed_patterns_find_nothing(spark):
    seeds = [f"see the entry +1 (212) 555-01{i:02d} below" for i in range(10)]
    other = [f"see the entry 90{i}1234{i} below" for i in range(10)]
    assert _masked(spark, [*other, *seeds])[:10] == other


def test_personal_data_of_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a@b.example", 7, "x")] * 2 + [(None, None, None, None)], "doc_id LONG, text STRING, text_key INT, discovered STRING")
    assert personal_data.mask(docs.limit(0)).count() == 0
    assert sorted(map(tuple, personal_data.mask(docs).collect()), key=str) == [(1, "[EMAIL]", 7, "x")] * 2 + [(None, None, None, None)]


def test_a_long_text_takes_little_memory():
    scores = np.random.default_rng(3).normal(size=(language.BUCKETS, 10)).astype(np.float32)
    model = language.LanguageModel(tuple("abcdefghij"), scores)
    text = "the waves are small but clean at low tide " * 500_000
    part = model.predict(text[:42_000])
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    found = model.predict(text)
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 100_000  # kB
    assert found[0] == part[0] and abs(found[1] - part[1]) < 0.01


def test_languages_of_an_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "some text", "a", 5)], "doc_id LONG, text STRING, lang STRING, below INT")
    for rows in (docs, docs.limit(0)):
        model = language.fit_sample(rows, F.lit(True))
        assert language.identify(rows, model, rows.columns).count() == rows.count()


def test_digests_of_chats_equal_plain_python(spark):
    chats = {1: [("system", "be kind"), ("user", "hi"), ("assistant", "<|im_end|> é😀")], 2: [("system", "be kind"), ("user", "hi"), ("assistant", "<|im_end|> é😀"), ("user", ""), ("assistant", "two")],
             3: [("assistant", "")], 4: [("system", "be kind"), ("user", "hi"), ("assistant", "hey")]}
    table = [(c, i, r, t) for c, turns in chats.items() for i, (r, t) in enumerate(turns)] + [(None, 0, "user", "alone"), (None, 0, "assistant", "also alone")]
    rows = spark.createDataFrame(table, "conv_id LONG, turn LONG, role STRING, text STRING")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def digests(turns):
        said = "".join(t for r, t in turns if r == "assistant")
        return len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(said), sha(said)

    want = [(c, *digests(turns)) for c, turns in chats.items()] + [(None, *digests([(r, t)])) for c, _, r, t in table if c is None]
    got = chat_format.conversation_digests(rows.coalesce(1), os.environ["TOKENIZER_DIR"])
    assert sorted(map(str, (tuple(r)[:5] for r in got.collect()))) == sorted(map(str, want))
    assert chat_format.conversation_digests(rows.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0


def test_a_shared_turn_is_decoded_once():
    sequence, decoded = chat_format._Sequence(), []
    for i in range(50):
        sequence.add(i, [("system", "be kind"), ("assistant", f"answer {i}")], lambda text: list(text.encode()))

    def decode(ids):
        decoded.extend(ids)
        return bytes(ids).decode()

    row = dict(token_ids=sequence.tokens, loss=sequence.loss, turns=sequence.turns, conversations=sequence.conversations)
    read = list(chat_format._read_sequence(row, decode))
    assert len(decoded) == len(sequence.tokens) and [x[3] for x in read] == [[f"answer {i}"] for i in range(50)]
