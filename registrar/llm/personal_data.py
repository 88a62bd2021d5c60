"""Personal data in texts, and the words near it that would give it away.

Addresses and numbers are found by their form. Hiding them is not enough if a
word beside them points to the same person: a name that is nearly always found
together with one phone number tells as much as the number. How much a word
reveals about an entity is measured over the whole corpus: the information that
both share, as a part of the information that the entity holds,

    log(N * both / (entity * word)) / log(N / entity)

where the counts are of documents. It is 1 for a word that occurs only where the
entity does, and 0 for one that occurs anywhere. Words that reveal nearly
everything are removed, those that reveal much are replaced by their kind.

Copies of a text are no evidence: the documents that hold an entity count once
for each different context, and a word must share several contexts with it.
Copies still count among all documents that hold the word.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.inputs import read, save, to_batches

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
# Only the first digit of a run can begin an address.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
# A shorter run of digits is no card, and none begins inside it.
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){15,}+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"\w{3,}")
LONGEST_LOCAL = 256
WINDOW = 80
MARKS = 1 << 20
KNOWN_WORDS = 200_000

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the digits end in the check digit that payment cards have."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    end = 0
    at = text.find("@")
    while at >= 0:
        if domain := DOMAIN.match(text, at + 1):
            # Look back in growing steps, so that a long text costs no more than the address.
            back = LONGEST_LOCAL
            while (start := LOCAL.search(text, max(end, at - back), at).start()) == at - back > end:
                back *= 4
            if start < at:
                end = domain.end()
                yield "email", start, end
        at = text.find("@", max(at + 1, end))


def digits_of(part: str) -> str:
    return "".join(c for c in part if "0" <= c <= "9")


def personal_spans(text: str) -> list[Span]:
    """Every address and number, by kind and then by place; ends are exclusive."""
    spans = list(emails(text))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = digits_of(m[0])
        if len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(digits_of(m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def code(part: str) -> int:
    """A signed 64-bit number for a text; 0 is kept for other use."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(part)).astype(np.int64)) or 1


def entity(text: str, span: Span) -> int:
    """The number of what a span names, however its digits are grouped."""
    kind, start, end = span
    value = text[start:end]
    return code(f"{kind}:{value.lower() if kind in ('email', 'ip') else digits_of(value)}")


def words(text: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    """Whole words of three or more characters in a stretch of text, in lower case."""
    for m in WORD.finditer(text, start, end):
        inside = (m.start() > start or not text[start - 1 : start].isalnum()) and (
            m.end() < end or not text[end : end + 1].isalnum()
        )
        if inside:
            yield m[0].lower(), *m.span()


def context(text: str) -> int:
    """A number that nearly equal texts mostly share: the least code of five-word shingles."""
    found = text.split()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    mixed = codes[: max(1, len(codes) - 4)].copy()
    for place in range(1, min(5, len(codes))):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) ^ codes[place : place + len(mixed)]
    return int(mixed.min().astype(np.int64))


NEAR = pa.schema([("entity", pa.int64()), ("term", pa.int64()), ("context", pa.int64())])
HELD = pa.schema([("term", pa.int64()), ("docs", pa.int64())])
ITSELF = 0


def near_terms(docs: DataFrame) -> DataFrame:
    """Per entity and context, the words near the entity, and the entity itself as term 0."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, int, int]]:
            for batch in batches:
                for value in batch["text"]:
                    text = value.as_py()
                    if not text or not (spans := personal_spans(text)):
                        continue
                    found, place = set(), context(text)
                    for span in spans:
                        name = entity(text, span)
                        found.add((name, ITSELF))
                        around = ((max(0, span[1] - WINDOW), span[1]), (span[2], min(len(text), span[2] + WINDOW)))
                        found.update((name, code(w)) for side in around for w, *_ in words(text, *side))
                    yield from ((name, term, place) for name, term in found)

        yield from to_batches(rows(), NEAR)

    return docs.select("text").mapInArrow(run, "entity long, term long, context long").distinct()


def documents_with(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How many documents hold each of ``terms``, a table of any size.

    Each task counts the words whose mark is set: one of MARKS bits, by the word's
    code. Words that share a mark with a term drop out in the join afterwards.
    """
    marks = np.zeros(MARKS, bool)
    marked = terms.select(F.pmod("term", F.lit(MARKS)).cast("int").alias("mark")).distinct()
    marks[marked.toPandas()["mark"].to_numpy(np.int64)] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(marks))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.unpackbits(shared.value).astype(bool)
        known: dict[str, int] = {}
        held: Counter[int] = Counter()

        def marked_code(word: str) -> int:
            if (found := known.get(word)) is None:
                found = code(word)
                found = found if marks[found % MARKS] else ITSELF
                if len(known) < KNOWN_WORDS:
                    known[word] = found
            return found

        for batch in batches:
            for value in batch["text"]:
                held.update({marked_code(word) for word in set(WORD.findall((value.as_py() or "").lower()))})
            if len(held) > KNOWN_WORDS:
                yield from to_batches(held.items(), HELD)
                held.clear()
        yield from to_batches(held.items(), HELD)

    counted = docs.select("text").mapInArrow(run, "term long, docs long")
    return terms.join(counted.groupBy("term").agg(F.sum("docs").alias("docs")), "term")


@dataclass(frozen=True)
class Disclosure:
    """When a word gives an entity away.

    ``generalise`` and ``remove`` are parts of the entity's information, and
    ``contexts`` is how many different texts must show both.
    """

    generalise: float = 0.85
    remove: float = 0.95
    contexts: int = 3


def revealing_terms(docs: DataFrame, limits: Disclosure = Disclosure()) -> DataFrame:
    """The words that disclose an entity: ``entity``, ``term`` and ``strength``, from 0 to 1."""
    together = save(
        near_terms(docs).groupBy("entity", "term").count().where(F.col("count") >= limits.contexts), "near-terms"
    )
    alone = together.where(F.col("term") == ITSELF).select("entity", F.col("count").alias("entity_count"))
    pairs = together.where(F.col("term") != ITSELF)
    if pairs.isEmpty():
        return pairs.select("entity", "term", F.lit(0.0).alias("strength"))
    held = save(documents_with(docs, pairs.select("term").distinct()), "term-documents")
    total = docs.count()
    shared = F.log(total * F.col("count") / (F.col("entity_count") * F.col("docs")))
    strength = F.try_divide(shared, F.log(F.lit(total) / F.col("entity_count")))
    found = pairs.join(alone, "entity").join(held, "term").select("entity", "term", strength.alias("strength"))
    return save(found.where(F.col("strength") >= limits.generalise), "revealing-terms")


def revealed_in(docs: DataFrame, revealing: DataFrame) -> DataFrame:
    """For each text that holds a disclosed entity, by ``text_key``, its revealing words."""

    @F.arrow_udf("array<long>")
    def entities(texts: pa.Array) -> pa.Array:
        plain = (value.as_py() or "" for value in texts)
        found = [list({entity(text, span) for span in personal_spans(text)}) for text in plain]
        return pa.array(found, pa.list_(pa.int64()))

    held = docs.select(F.xxhash64("text").alias("text_key"), F.explode(entities("text")).alias("entity"))
    named = held.join(revealing, "entity").groupBy("text_key", "term").agg(F.max("strength").alias("strength"))
    listed = named.groupBy("text_key").agg(F.collect_list(F.struct("term", "strength")).alias("terms"))
    return save(listed, "revealed-terms")


def kind_of(word: str) -> str:
    """What a word is replaced by when it reveals too much, but not everything."""
    return "[number]" if word.isdigit() else "[name]" if word[0].isupper() else "[word]"


def sanitise(text: str, terms: dict[int, float], limits: Disclosure) -> tuple[list[Span], str]:
    """All spans of a text, and the text without them."""
    base = personal_spans(text)
    cuts = [(start, end, f"[{kind}]") for kind, start, end in base]
    added = []
    if terms:
        taken = np.zeros(len(text) + 1, bool)
        for _, start, end in base:
            taken[start:end] = True
        for word, start, end in words(text, 0, len(text)):
            strength = terms.get(code(word))
            if strength is not None and not taken[start:end].any():
                added.append((TERM, start, end))
                cuts.append((start, end, "" if strength >= limits.remove else kind_of(text[start:end])))
    clean, done = [], 0
    for start, end, label in sorted(cuts):
        if start >= done:
            clean += [text[done:start], label]
        done = max(done, end)
    return base + added, "".join([*clean, text[done:]])


def hide_personal_data(docs: DataFrame, limits: Disclosure = Disclosure()) -> DataFrame:
    """``doc_id`` and ``found`` for every row of ``docs``: what is personal in its text.

    Uses ``doc_id`` and ``text``. ``found`` has ``spans``, each with a ``kind``
    (one of KINDS, or TERM for words that give one of them away), ``start`` and
    ``end`` in code points, in the order of the kinds and then of place, and
    ``clean_text``, the text with every span replaced or removed. A null text
    has no spans and stays null; rows that are equal have equal results.
    """
    revealing = revealing_terms(docs, limits)
    rows = docs.select("doc_id", "text")
    if revealing.isEmpty():
        rows = rows.withColumn("terms", F.lit(None).cast("array<struct<term:long,strength:double>>"))
    else:
        rows = rows.join(revealed_in(rows, revealing), F.xxhash64("text") == F.col("text_key"), "left")
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("spans array<struct<kind:string,start:long,end:long>>, clean_text string")
    def run(texts: pa.Array, terms: pa.Array) -> pa.Array:
        spans, clean = [], []
        for text, listed in zip(texts, terms):
            strengths = {t["term"]: t["strength"] for t in listed.as_py() or ()}
            found, left = sanitise(text.as_py() or "", strengths, limits)
            spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
            clean.append(left if text.is_valid else None)
        return pa.StructArray.from_arrays(
            [pa.array(spans, spans_type), pa.array(clean, pa.string())], names=["spans", "clean_text"]
        )

    return rows.select("doc_id", run("text", "terms").alias("found"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where all of it lies."""
    found = hide_personal_data(read(spark, data_dir, "documents"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found.spans", lambda span: span["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(of_kinds(*KINDS)), 256).alias("base_sha256"),
        listed(F.col("found.spans")).alias("spans"),
    )
