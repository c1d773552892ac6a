"""Token ids of whole texts from a tokenizer that drops white space."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import islice
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Words whose ids are remembered between documents (about 250 MB for each Python
# worker), and their longest length.
REMEMBERED_WORDS = 1_300_000
LONGEST_REMEMBERED = 40
WORDS_AT_ONCE = 5000


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> Callable[[pa.StringArray], list[np.ndarray]]:
    """A function from texts to their ids, without special tokens added.

    The tokenizer must drop white space, never join characters across it, and
    keep runs of letters apart from punctuation. Then a text's ids are those of
    its words in order, and each frequent word needs to be encoded only once.
    """
    # Each task has one core; the tokenizer's own threads would only wait for it.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_file)
    suffix = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix")
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    if suffix:
        ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
    folds_case = tokenizer.encode("A").ids == tokenizer.encode("a").ids
    known: dict[str, bytes] = {}

    def one_by_one(words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<i4").tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def together(words: list[str]) -> list[bytes]:
        """Words of letters only, encoded as one text and cut at word ends."""
        [encoded] = tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(encoded.ids, "<i4")
        ends = ((np.flatnonzero(ends_word[ids]) + 1) * 4).tolist()
        if len(ends) != len(words):
            return one_by_one(words)
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def learn(new: set[str]) -> None:
        """Add the ids of ``new`` words. Words of letters are encoded together; a
        word followed by punctuation gets the ids of the word and of the marks."""
        plain = set(filter(str.isalpha, new))
        marked = list(new.difference(plain))
        stems = [word.rstrip(punctuation) for word in marked]
        letters = plain.union(filter(str.isalpha, stems)).difference(known)
        if folds_case:
            capital = [word for word in letters if word.isascii() and not word.islower()]
            letters = letters.difference(capital).union([word.lower() for word in capital]).difference(known)
        if letters:
            letters = list(letters)
            for at in range(0, len(letters), WORDS_AT_ONCE):
                part = letters[at : at + WORDS_AT_ONCE]
                known.update(zip(part, together(part)))
        if folds_case:
            known.update([(word, known[word.lower()]) for word in capital])
        # One capital letter gains a mark in lower case, which would join the others.
        whole = [word for word, stem in zip(marked, stems) if not stem.isalpha() or "İ" in stem]
        tails = [word[len(stem) :] for word, stem in zip(marked, stems)]
        if others := list(set(tails).union(whole).difference(known)):
            known.update(zip(others, one_by_one(others)))
        known.update({word: known[stem] + known[tail] for word, stem, tail in zip(marked, stems, tails) if word not in known})

    def encode(texts: pa.StringArray) -> list[np.ndarray]:
        if len(known) > REMEMBERED_WORDS:
            # Frequent words were met first; they stay.
            first = list(islice(known.items(), REMEMBERED_WORDS // 2))
            known.clear()
            known.update(first)
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if new := set(distinct).difference(known):
            learn(new)
        parts = [known[word] for word in distinct]
        for word in [word for word in new if len(word) > LONGEST_REMEMBERED]:
            del known[word]
        # The ids of the distinct words side by side, then taken in the texts' order.
        ids, sizes = np.frombuffer(b"".join(parts), "<i4"), np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        place = coded.indices.to_numpy()
        counts = sizes[place]
        ends = np.cumsum(np.append(0, counts))
        shift = (np.cumsum(sizes) - sizes)[place] - ends[:-1]
        number = np.int32 if ends[-1] < 2**31 else np.int64
        taken = np.repeat(shift.astype(number), counts)
        taken += np.arange(ends[-1], dtype=number)
        found = ids[taken]
        bounds = ends[words.offsets.to_numpy()].tolist()
        return [found[start:end] for start, end in zip(bounds, bounds[1:])]

    return encode
