"""The merging encoder against the sentencepiece library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from sectorwatch.llm.piece_codec import Codec, encoded_and_decoded

MODEL = (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()
CODEC, LIBRARY = Codec(MODEL), sentencepiece.SentencePieceProcessor(model_proto=MODEL)
#: Made up for the test: odd spaces, marks, control signs, special strings, long runs and mixed scripts.
TEXTS = ["", " ", "  ", "▁", " ▁ a▁", "a  b   c ", "\n\n\tx", "<s>a</s><0x0A><unk>", "nul\x00nul", "aaaa" * 3000, "ab" * 9000, "=" * 5001, "日本語のテキスト", "naïve café 🙂🙂", "﻿x y",
         "the quick brown fox " * 700, "".join(map(chr, range(32, 3000)))]


def test_ids_equal_the_library():
    assert [own.tolist() for own in CODEC.encoded(pa.array(TEXTS))] == LIBRARY.encode(TEXTS, add_bos=True, add_eos=True)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aabehnrst  ▁.0é語\n") | st.characters(exclude_categories=["Cs"]), max_size=40), max_size=4))
def test_ids_equal_the_library_on_any_text(texts):
    assert [own.tolist() for own in CODEC.encoded(pa.array(texts, pa.string()))] == LIBRARY.encode(texts, add_bos=True, add_eos=True)


def test_one_agenda_equals_many():
    words = ["".join(w) for w in np.random.default_rng(5).choice(list("aeinrstth▁é"), (300, 40))]
    parts = [CODEC.merges.characters[[ord(c) for c in word]] for word in words]
    merged, owner = CODEC.merges.many(np.concatenate(parts), np.repeat(np.arange(300), 40))
    assert [merged[owner == k].tolist() for k in range(300)] == [CODEC.merges.one(own.tolist()) for own in parts]


def test_rows(spark):
    rows = spark.createDataFrame([(1, "one text", "x"), (1, "one text", "x"), (2, None, "y"), (None, " two\n texts ", None)], "doc_id long, text string, ids string")
    found = [(r["doc_id"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist(), r["decoded"]) for r in encoded_and_decoded(rows, MODEL).collect()]
    expected = [LIBRARY.encode(t, add_bos=True, add_eos=True) for t in ("one text", "one text", "", " two\n texts ")]
    assert found == [(n, len(ids), ids, LIBRARY.decode(ids)) for n, ids in zip((1, 1, 2, None), expected)]


@pytest.mark.parametrize("schema", ["doc_id long, text string"])
def test_empty_table(spark, schema):
    assert encoded_and_decoded(spark.createDataFrame([], schema), MODEL).count() == 0
