"""Token counts, packing and sharding against the tokenizer libraries and their own laws."""

import json
import os
import zlib
from functools import reduce
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from sectorwatch.llm import packing
from sectorwatch.llm.jobs import document_shards, tokenizer_file
from sectorwatch.llm.sharding import permute, place_of, row_at, shuffled_shards
from sectorwatch.llm.token_counts import Transducer, token_counts

PARTS = ["a", "the", " ", " ", "  ", "\n", "é", "</s>", "<|endoftext|>", "▁", "\t", "日本", "ing", "'s", "T", ".", "12"]


def texts(rng, count):
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(15))) for _ in range(count)]


def test_transducer_counts_as_the_tokenizer_does(documents, rng):
    model = tokenizer_file("piece_bpe_32k.model")
    library, transducer, made = sentencepiece.SentencePieceProcessor(model_proto=model), Transducer(model), texts(rng, 500)
    expected = list(map(len, library.encode(made)))
    assert transducer.count_all(pa.array(made)).tolist() == expected
    for size in (1, 3, 7, 1000):
        for text, n in zip(made, expected):
            marked = "▁" + text.replace(" ", "▁") if text else ""
            chunks = [transducer.mapped(marked[k:k + size]) for k in range(0, len(marked), size)] or [transducer.mapped("")]
            assert transducer.total(reduce(transducer.composed, chunks)) == n
    rows = [*enumerate(made), (900, None), (901, "word " * 5000), (901, "word " * 5000), (902, "long texts  in chunks\n" * 200), (903, "=" * 999), (None, "ab" * 500)]
    for chunk_chars in (1 << 20, 100):
        found = sorted(map(tuple, token_counts(documents(rows), model, chunk_chars=chunk_chars).collect()), key=str)
        assert found == sorted(((i, len((t or "").encode()), n, n > 4096) for i, t in rows for n in [len(library.encode(t or ""))]), key=str)
    assert token_counts(documents([]), model).count() == 0


def test_counting_calls_no_tokenizer(monkeypatch):
    transducer = Transducer(tokenizer_file("piece_bpe_32k.model"))
    monkeypatch.setattr(sentencepiece.SentencePieceProcessor, "encode", None)
    assert transducer.count_all(pa.array(["Hello there", ""])).tolist() == [2, 0]


def test_packed_pieces_cover_every_token_once(documents, rng):
    definition = tokenizer_file("word_bpe_49k.json").decode()
    rows = [*enumerate(texts(rng, 400)), (900, None), (901, "word other " * 50), (901, "word other " * 50)]
    library = Tokenizer.from_str(definition)
    placed = packing.packed(packing.stored_pieces(documents(rows), definition, 32), 32, partition_pieces=100).collect()
    expected = []
    for i, text in rows:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected += [(i, n, s, len(ids[s:s + 32]), zlib.crc32(ids[s:s + 32].tobytes())) for n, s in enumerate(range(0, len(ids), 32))]
    assert sorted(tuple(r)[:5] for r in placed) == sorted(expected)
    sequences = {}
    for r in placed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 32
    bound = packing.lower_bound(np.array([r["length"] for r in placed]), 32)
    assert bound <= len(sequences) <= bound + 2


def test_words_of_one_task_serve_the_next(rng, monkeypatch):
    shared = SimpleNamespace(value={"definition": tokenizer_file("word_bpe_49k.json").decode()})
    batch = pa.record_batch([pa.array(range(300)), pa.array(texts(rng, 300))], ["doc_id", "text"])
    cut = packing._cut(shared, 32, 0)
    first = list(cut(iter([batch])))
    with monkeypatch.context() as known_words_only:
        known_words_only.setattr(packing.WordTokenizer, "_learn", None)
        assert list(cut(iter([batch]))) == first
    monkeypatch.setattr(packing, "MOST_WORDS", 1)  # all words are forgotten and tokenised anew
    assert list(cut(iter([batch]))) == first


def test_words_and_punctuation_give_the_ids_of_the_whole_text(rng):
    definition = tokenizer_file("word_bpe_49k.json").decode()
    marks = [*"aeIsStTdmé7²,.;:!?'\"()[]{}-_/\\^`~@#$%&*+=<|> \n\tİJß×", "'ll", "don't", "\u0301", "\u030c", "\u0338", "…", "<|endoftext|>", "日本"]
    made = ["".join(rng.choices(marks, k=rng.randrange(12))) for _ in range(5000)]
    unlike = json.loads(definition)  # a tokenizer that joins letters and punctuation
    unlike["pre_tokenizer"]["pretokenizers"][0]["pattern"] = {"Regex": r"\S+"}
    for rules in (definition, json.dumps(unlike)):
        library, tokenizer = Tokenizer.from_str(rules), packing.WordTokenizer(rules)
        for some in ([t for t in made if "<|endoftext|>" not in t], made):
            ids, bounds = tokenizer.encode(pa.array(some), 0)
            assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [library.encode(t, add_special_tokens=False).ids + [0] for t in some]
    tokenizer = packing.WordTokenizer(definition)
    tokenizer.encode(pa.array(["word word, word. word! été été."]), 0)
    assert set(tokenizer.places) == {"", "word", ",", ".", "!", "été"}


def test_lower_bound_never_exceeds_a_packing():
    for seed in range(30):
        lengths = np.random.default_rng(seed).integers(1, 21, 40)
        sequence, _, room = packing.best_fit(lengths, 20)
        assert (np.bincount(sequence, lengths) + room == 20).all()
        assert packing.lower_bound(lengths, 20) <= len(room)


def test_permutation_is_one_to_one_and_computable():
    for total in (1, 2, 3, 24, 1000):
        moved = permute(np.arange(total), total, 5)
        assert sorted(moved) == list(range(total))
        assert (permute(moved, total, 5, back=True) == np.arange(total)).all()
    shard, slot = place_of(17, 1000, 24, 5)
    assert row_at(shard, slot, 1000, 24, 5) == 17


def test_shards_are_even_and_gapless(spark, documents):
    rows = [(n % 40, f"t{n % 7}") for n in range(100)] + [(None, None), (1, "")]
    placed = shuffled_shards(documents(rows), 8, ["doc_id", "text"]).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(len, slots.values())) == [12] * 2 + [13] * 6
    assert {r["sorted_range"] for r in placed} == {-2}
    assert shuffled_shards(documents([]), 8, ["doc_id", "text"]).count() == 0


def test_document_shards_repeat(spark):
    tables = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
    first, again = (sorted(map(str, document_shards(spark, tables).collect())) for _ in range(2))
    assert first == again
