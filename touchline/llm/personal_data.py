"""Personal data in texts: known formats, and identifiers found by context.

Email addresses, IP addresses, card and phone numbers are found by their
format, and so are secrets: long words in which letters and digits alternate as in
random keys. They are the seeds of a bootstrap: the words around them form lexical
patterns, and every value that looks like an identifier (a word with digits, or
neighbouring groups of digits) is linked to the patterns it occurs in. Spark
scores this graph in rounds: a pattern is trusted by the share of its values that
are believed to be personal data, and a value is believed by the patterns that
hold it. Values in trusted patterns are reported as kind ``other``. Words without
digits, such as user names, are reported too where a pattern stays trusted with all
words that it holds counted as harmless.

Positions are code points, end exclusive. Defined results: a null text counts
as empty. What is found in a text depends on this text and the trusted patterns
alone, so ids may be missing or repeated. Other columns are ignored by
``find_personal_data`` and kept by ``mask_personal_data``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGIT = re.compile(r"[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){12,}+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Groups of digits joined by single spaces, hyphens or brackets, such as phone and
# account numbers; the first may start with a country code.
GROUP = r"(?:\([0-9]++\)|[0-9]++(?!\w))"
GROUPS = re.compile(rf"(?<![^\s\"'`(\[{{<=:,;])(?:[A-Za-z]{{1,4}}+[0-9]++(?!\w)|{GROUP})(?:(?:[\x20\xa0-]|(?<=\))|(?=\()){GROUP})++")
GROUP_PARTS = re.compile(r"[^\s-]+")
SPACE = re.compile(r"\s")
WORD = re.compile(r"\S+")
EDGES = "\"'`.,;:!?()[]{}<>"
LEAST_LENGTH = 6
LEAST_DIGITS = 3
# The longest account numbers. A longer row of groups is read as several values.
MOST_DIGITS = 34
# Keys and tokens: at least this long, and at least every fifth character is a digit next
# to a letter or a letter next to a digit (in random ones about every second is).
KEY = re.compile(r"(?<![\w+/=-])[A-Za-z0-9_+/-]{20,}+={0,2}")
KEY_CHANGE = re.compile(r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]")
CONTEXT = 80
# Distinct seed values that a trusted pattern holds at least, and its trust.
SUPPORT = 3
TRUST = 0.8
# It also holds at least this share of all pairs of a pattern and a seed. So there are at
# most a hundred thousand trusted patterns, however large the corpus is.
LEAST_SHARE = 1e-5
ROUNDS = 2

SPANS_SCHEMA = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, found string"


class Contexts:
    """Patterns, and the words that stand right before their values."""

    def __init__(self, patterns: Iterable[str]):
        self.patterns = frozenset(patterns)
        self.heads = frozenset(p.partition(" <>")[0].rpartition(" ")[2] for p in self.patterns)


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def known_formats(text: str) -> list[tuple[str, int, int]]:
    """Spans of the known formats by kind, then by start."""
    spans = [("email", *span) for span in _emails(text)]
    if not DIGIT.search(text):
        return spans
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def secret_keys(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Words that look like random keys, outside the ``taken`` spans."""
    spans, at = [], 0
    taken = sorted(taken)
    for m in KEY.finditer(text):
        start, end = m.span()
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if (at == len(taken) or taken[at][0] >= end) and 5 * len(KEY_CHANGE.findall(m[0])) >= end - start:
            spans.append((start, end))
    return spans


def _pieces(start: int, groups: str) -> Iterator[tuple[int, int, int]]:
    """Spans of neighbouring groups with at most ``MOST_DIGITS`` digits, or of a single
    longer group, and their digits."""
    first = last = count = 0
    for m in GROUP_PARTS.finditer(groups):
        digits = sum(map(str.isdigit, m[0]))
        if count and count + digits > MOST_DIGITS:
            yield start + first, start + last, count
            first, count = m.start(), 0
        last, count = m.end(), count + digits
    yield start + first, start + last, count


def _identifiers(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Words with digits outside the ``taken`` spans; of key=value, the value."""
    at, last = 0, 0
    taken = sorted(taken)
    while digit := DIGIT.search(text, at):
        start = digit.start()
        while start > last and not text[start - 1].isspace():
            start -= 1
        space = SPACE.search(text, digit.end())
        at = last = end = space.start() if space else len(text)
        start = max(start, text.rfind("=", start, end) + 1)
        while start < end and text[start] in EDGES:
            start += 1
        while end > start and text[end - 1] in EDGES:
            end -= 1
        while taken and taken[0][1] <= start:
            taken.pop(0)
        if taken and taken[0][0] < end:
            continue
        if end - start >= LEAST_LENGTH and sum(c.isdigit() for c in text[start:end]) >= LEAST_DIGITS:
            yield start, end


def _candidates(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Identifiers of one word or of several groups of digits, by start."""
    spans = set(_identifiers(text, taken))
    taken, at = sorted(taken), 0
    for m in GROUPS.finditer(text):
        for start, end, digits in _pieces(m.start(), m[0]):
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            free = at == len(taken) or taken[at][0] >= end
            if free and end - start >= LEAST_LENGTH and digits >= LEAST_DIGITS:
                spans.add((start, end))
    return sorted(spans)


def _plain_words(text: str, taken: list[tuple[int, int]], contexts: Contexts) -> Iterator[tuple[int, int, set[str]]]:
    """Words outside the ``taken`` spans that stand in ``contexts``, with these."""
    words = [w.lower() for w in text.split()]
    # What stands before a word is the word before it, or a bracket or key= of its own.
    near = [i for i, w in enumerate(words) if (i and words[i - 1] in contexts.heads) or w[0] in EDGES or "=" in w]
    if not near:
        return
    places = [m.span() for m in WORD.finditer(text)]
    taken, at = sorted(taken), 0
    for i in near:
        start, end = places[i]
        start = max(start, text.rfind("=", start, end) + 1)
        while start < end and text[start] in EDGES:
            start += 1
        while end > start and text[end - 1] in EDGES:
            end -= 1
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if (at < len(taken) and taken[at][0] < end) or not any(map(str.isalnum, text[start:end])):
            continue
        if held := contexts.patterns.intersection(_patterns(text, start, end)):
            yield start, end, held


def _words_before(text: str, start: int) -> list[str]:
    """The two words before a place, looked for as far back as needed."""
    size = CONTEXT
    while True:
        words = text[max(0, start - size) : start].split()
        if len(words) > 2 or size >= start:
            return words[-2:]
        size *= 4


def _word_after(text: str, end: int) -> list[str]:
    size = CONTEXT
    while True:
        words = text[end : end + size].split(None, 2)
        if len(words) > 1 or end + size >= len(text):
            return words[:1]
        size *= 4


def _patterns(text: str, start: int, end: int) -> list[str]:
    """Patterns of the words around a span."""
    left = [w.lower() for w in _words_before(text, start)]
    right = [w.lower() for w in _word_after(text, end)]
    patterns = [f"{' '.join(left)} <>"] if len(left) == 2 else []
    if left and right:
        patterns.append(f"{left[-1]} <> {right[0]}")
    return patterns


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Patterns with the values that they hold."""
    for batch in batches:
        links = set()
        for text in filter(None, batch.column("text").to_pylist()):
            base = [span[1:] for span in known_formats(text)]
            base += secret_keys(text, base)
            for seed, spans in ((True, base), (False, _candidates(text, base))):
                links.update((p, text[a:b], seed) for a, b in spans for p in _patterns(text, a, b))
        patterns, values, seeds = zip(*links) if links else ((), (), ())
        columns = [pa.array(patterns, pa.string()), pa.array(values, pa.string()), pa.array(seeds, pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, ["pattern", "value", "seed"])


def _trust_with_words(trust: float, held: int, words: int) -> float:
    """The trust of a pattern that also holds so many harmless words."""
    return trust * held / (held + words)


def _word_links(batches: Iterator[pa.RecordBatch], trusted: dict[str, tuple[float, int]]) -> Iterator[pa.RecordBatch]:
    """Trusted patterns with the plain words that they hold.

    More words only lower the trust of a pattern. Once the words found are enough
    to refuse it, further ones can't change that and are not looked for.
    """
    contexts, refused = Contexts(trusted), 0
    found = {pattern: set() for pattern in trusted}
    for batch in batches:
        links = []
        for text in filter(None, batch.column("text").to_pylist()):
            if not contexts.patterns:
                break
            taken = [span[1:] for span in known_formats(text)]
            taken += secret_keys(text, taken)
            taken += _candidates(text, taken)
            for a, b, held in _plain_words(text, taken, contexts):
                word = text[a:b].lower()
                for p in held:
                    if word not in found[p] and _trust_with_words(*trusted[p], len(found[p])) >= TRUST:
                        found[p].add(word)
                        links.append((p, word))
                        refused += _trust_with_words(*trusted[p], len(found[p])) < TRUST
            if 2 * refused >= len(contexts.patterns):
                contexts, refused = Contexts(p for p in contexts.patterns if _trust_with_words(*trusted[p], len(found[p])) >= TRUST), 0
        patterns, words = zip(*links) if links else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(patterns, pa.string()), pa.array(words, pa.string())], ["pattern", "word"])


def trusted_patterns(links: DataFrame, support: int = SUPPORT, trust: float = TRUST, rounds: int = ROUNDS) -> DataFrame:
    """``pattern, trust, held`` of the patterns that reliably hold personal data,
    with the number of values they hold.

    ``links(pattern, value, seed)`` is the distinct pattern-instance graph.
    """
    seeds = links.agg(F.count_if("seed")).first()[0]
    support = max(support, math.ceil(LEAST_SHARE * seeds))
    belief = F.col("seed").cast("double")
    scored = links.select("pattern", "value", "seed", belief.alias("belief"))
    for left in reversed(range(rounds)):
        patterns = (
            scored.groupBy("pattern")
            .agg(F.avg("belief").alias("trust"), F.count_if("seed").alias("support"), F.count("*").alias("held"))
            .where(F.col("support") >= support)
            .select("pattern", "trust", "held")
            .checkpoint()
        )
        if left:
            # A value is doubted only as far as every pattern that holds it is.
            doubt = F.exp(F.sum(F.log(F.lit(1.000001) - F.col("trust"))))
            beliefs = links.where("not seed").join(patterns, "pattern").groupBy("value").agg((1 - doubt).alias("found")).checkpoint()
            scored = links.join(beliefs, "value", "left").select(
                "pattern", "value", "seed", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("found", F.lit(0.0))).alias("belief")
            )
    return patterns.where(F.col("trust") >= trust)


def learn_contexts(texts: DataFrame) -> tuple[Contexts, Contexts]:
    """The trusted patterns of ``texts(text)``, and those of them that are trusted
    with plain words too. Each has several known values, so they are few beside
    the texts."""
    links = texts.mapInArrow(_links, "pattern string, value string, seed boolean").distinct().checkpoint()
    trusted = {row.pattern: (row.trust, row.held) for row in trusted_patterns(links).collect()}
    contexts = Contexts(trusted)
    if not trusted:
        return contexts, contexts
    words = texts.mapInArrow(lambda batches: _word_links(batches, trusted), "pattern string, word string").distinct()
    counts = words.groupBy("pattern").agg(F.count("*").alias("words")).collect()
    # A pattern without plain words has none to report.
    return contexts, Contexts(row.pattern for row in counts if _trust_with_words(*trusted[row.pattern], row.words) >= TRUST)


def found_by_context(text: str, base: list[tuple[str, int, int]], contexts: tuple[Contexts, Contexts]) -> list[tuple[str, int, int]]:
    """Secrets, and spans that trusted patterns add to those of known formats, by start.
    Of overlapping ones the first and longest counts."""
    for_numbers, for_words = contexts
    taken = [span[1:] for span in base]
    keys = secret_keys(text, taken)
    secrets = [("secret", *span) for span in keys]
    if not for_numbers.patterns:
        return secrets
    taken += keys
    candidates = _candidates(text, taken)
    found = [span for span in candidates if not for_numbers.patterns.isdisjoint(_patterns(text, *span))]
    if for_words.patterns:
        found += [(a, b) for a, b, _ in _plain_words(text, taken + candidates, for_words)]
    spans, last = [], 0
    for start, end in sorted(found, key=lambda span: (span[0], -span[1])):
        if start >= last:
            spans.append(("other", start, end))
            last = end
    return sorted(spans + secrets, key=lambda span: span[1])


def _spans(batches: Iterator[pa.RecordBatch], contexts: tuple[Contexts, Contexts]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            base = known_formats(text or "")
            kinds = [kind for kind, _, _ in base]
            listed = (",".join(f"{k}:{a}:{b}" for k, a, b in spans) for spans in (base, found_by_context(text or "", base, contexts)))
            rows.append((*map(kinds.count, KINDS), *listed))
        columns = zip(*rows) if rows else [()] * (len(KINDS) + 2)
        types = [pa.int64()] * len(KINDS) + [pa.string()] * 2
        arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", *(f"n_{k}" for k in KINDS), "base", "found"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base, found`` per row.

    ``base`` lists the spans of known formats as kind:start:end, ``found`` those
    that context adds; both are comma-joined and may be empty.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    contexts = learn_contexts(texts.select("text"))
    return texts.mapInArrow(lambda batches: _spans(batches, contexts), SPANS_SCHEMA)


def masked(text: str, contexts: tuple[Contexts, Contexts]) -> str:
    """``text`` with each span of personal data replaced by its kind."""
    base = known_formats(text)
    parts, last = [], 0
    for start, end, kind in sorted((a, b, kind) for kind, a, b in base + found_by_context(text, base, contexts)):
        if start >= last:
            parts += [text[last:start], f"<{kind.upper()}>"]
        last = max(last, end)
    return "".join(parts) + text[last:]


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the texts replaced by its kind, such as
    ``<EMAIL>``. Null texts stay null."""
    contexts = learn_contexts(docs.select(F.col(text_col).alias("text")))

    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else masked(t, contexts) for t in texts], dtype=object)

    return docs.withColumn(text_col, F.pandas_udf(mask, "string")(text_col))
