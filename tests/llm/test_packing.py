import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_texts
from touchline.llm.packing import deal, pack
from touchline.llm.queries import WORD_TOKENIZER, tokenizer_file
from touchline.llm.word_tokens import word_encoder


def test_dealing_balances_and_never_overfills():
    lengths = np.random.default_rng(0).integers(1, 512, 3000).tolist()
    window = deal(lengths, 4096)
    sums = np.bincount(window, lengths)
    assert sums.max() <= 4096
    assert len(sums) <= -(-sum(lengths) // 4096) + 1
    assert sums.max() - sums.min() < 100
    assert deal([4096, 4096, 1], 4096).tolist() in ([0, 1, 2], [1, 0, 2], [2, 1, 0], [0, 2, 1], [1, 2, 0], [2, 0, 1])


def test_word_encoder_equals_the_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    texts = ["", "Don't stop, it's  fine...", "İ| İa ÉTÉ, été", "a b\tc\x1fd 12a,", "<|endoftext|> x<|endoftext|>", "word\x01word ' 's", "é é."]
    texts += [text or "" for text in odd_texts()]
    found = word_encoder(tokenizer_file(WORD_TOKENIZER))(pa.array(texts))
    assert [ids.tolist() for ids in found] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_packed_pieces_restore_every_document(spark):
    texts = odd_texts() * 3
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    rows = pack(documents(spark, texts), tokenizer_file(WORD_TOKENIZER)).collect()
    restored, filled = {}, {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert row.start == len(restored.setdefault(row.doc_id, []))
        restored[row.doc_id] += row.ids
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + len(row.ids)
    assert max(filled.values()) <= 4096
    assert restored == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    assert pack(documents(spark, texts).limit(0), tokenizer_file(WORD_TOKENIZER)).count() == 0
