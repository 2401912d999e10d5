"""Packing: ids equal those of whole texts, sequences hold every piece without gaps, few are opened."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm.packing import Encoder, pack_documents, plan_sequences, token_pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_piece_has_its_place(documents):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["the", "Éa's", "12", "\n\n x", "  ", "don't", "日本", "<|endoftext|>"]) for _ in range(rng.choice([0, 3, 50, 700]))) for _ in range(60)]
    rows = [*enumerate(texts), (100, None), (101, ""), (102, "  \n "), (103, "a " * 9000), (104, texts[5]), (None, "no id"), (7, "again")]
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = []
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        first = len(ids) % 64 or 64
        ends = [first, *range(first + 64, len(ids) + 1, 64)] if len(ids) > 64 else [len(ids)]
        for k, (a, b) in enumerate(zip([0, *ends], ends)):
            expected.append((i, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    got = pack_documents(documents(rows), VOCABULARY, 64).collect()
    order = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted([tuple(r[:5]) for r in got], key=order) == sorted(expected, key=order)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64


def test_words_give_the_ids_of_the_whole_text():
    rng = random.Random(3)
    marks = [" ", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "\u3000", "\u200b", "\u180e", "a", "Éb", "'s", "'", "12", "²", "_", "!?", "日本", "e\u0301", "🙂", "\0",
             "<|endoftext|>", "<|endof"]
    texts = ["".join(rng.choices(marks, k=rng.randrange(40))) for _ in range(5000)] + [" " * 1_000_000 + "x"]
    encoder, whole = Encoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode("<|endoftext|>"), "<u4").tolist() == [50256]


def test_ids_can_be_kept_and_empty_table(documents):
    row = token_pieces(documents([(1, "the end")]), VOCABULARY, keep_ids=True).first()
    assert row.ids[-1] == 2 and row.length == len(row.ids)
    assert pack_documents(documents([]), VOCABULARY).count() == 0


def test_plan_needs_few_sequences():
    assert plan_sequences({6: 10, 4: 10, 3: 2, 7: 1}, 10).sequence.max() < 12
    rng = np.random.default_rng(0)
    counts = {int(k): int(v) for k, v in enumerate(rng.integers(0, 900, 1025)) if k and v}
    plan = plan_sequences(counts, 1024)
    assert plan.sequence.max() + 1 <= 1.01 * sum(k * v for k, v in counts.items()) / 1024 + 600


def test_a_process_keeps_no_words_after_its_task(documents, spark):
    token_pieces(documents([(i, f"word{i} and more") for i in range(200)]), VOCABULARY).collect()

    def held(batches):
        from tidemark.llm.packing import load_encoder

        for batch in batches:
            yield batch.assign(id=len(load_encoder(VOCABULARY).known))

    assert {r.id for r in spark.range(64).mapInPandas(held, "id long").collect()} == {0}


def test_the_tokenizer_gets_few_texts():
    class Counting:
        def __init__(self, own):
            self.own, self.texts = own, 0

        def encode_batch_fast(self, texts, **how):
            self.texts += len(texts)
            return self.own.encode_batch_fast(texts, **how)

    encoder = Encoder(VOCABULARY)
    encoder.tokenizer = counting = Counting(encoder.tokenizer)
    text = " ".join(f"{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyz'[i // 100 % 6]}{mark}" for i in range(600) for mark in (" ", ", ", ".\n"))
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == counting.own.encode(text, add_special_tokens=False).ids
    assert counting.texts < 20
