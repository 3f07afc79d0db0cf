"""Personal data in texts: fixed formats, and identifiers found by what stands in front of them.

E-mail and IP addresses, card and phone numbers and long hexadecimal keys have fixed formats.  They are
the seeds of a bootstrap: a label such as ``token = "`` or ``"token": "``, or two words such as ``password is``,
in front of many seeds become a pattern, and what stands behind a trusted pattern is an identifier even if its
format is new.  Labels are read everywhere.  Pairs of words are taken from before the seeds and counted in all texts, and
those that mostly stand before something else are left out.  Patterns and values form a graph over the whole corpus.  A pattern is trusted by the share of its distinct values that are trusted,
a value by its best pattern, and Spark repeats this a few rounds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.llm.rolling import Chunk, RangeHash, chunks, mix
from inkline.llm.spans import slices
from inkline.session import checkpoint_root
from inkline.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "key", "identifier")
ROUNDS = 3
#: A pattern needs this trust, which counts two untrusted values besides its own.
MIN_TRUST = 0.6
#: With fewer distinct values, all of them seeds, a pattern cannot reach that trust.
MIN_SEEDS = 3

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never starts inside a run of digits, so longer runs are read once.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KEY = re.compile(r"(?<![0-9A-Za-z])[0-9a-f]{32,}+(?![0-9A-Za-z])")
DIGIT = re.compile("[0-9]")

#: Two words are a context only if seeds stand behind them in this share of their places.  With fewer seeds among its
#: values, no pattern reaches the trust it needs within the rounds.
MIN_SEED_SHARE = 0.25
#: Contexts to look for are marked in a table of this many bits, whatever their number.
CONTEXT_BITS = 1 << 26

#: Behind a label, perhaps in quotes, come a colon or equals sign, perhaps a quote, and a value, read to its real end.
QUOTE = re.compile(r"[ \t]{0,3}([\"']?)")
VALUE = re.compile(r"[^\s\"'<>,;]*+")
AFTER_VALUE = ".:!?)]}"
#: What may stand between the words of a context and its value.
OPENING = "\"'([{<#"
WHITE = " \t\n\v\f\r"
WORD = re.compile(r"[^ \t-\r]+")
#: Contexts are compared in lower case, with all digits alike.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A"): ord("Z") + 1] += 32
FOLD[ord("0"): ord("9") + 1] = ord("0")


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            done = m.end()
            yield start, done


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all data in fixed formats, by kind and start; kinds count from 0 in ``KINDS``."""
    found = [(0, a, b) for a, b in _emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m.groups())]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 13:
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and luhn(digits):
                    found.append((2, *m.span()))
        if "+" in text:
            found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
        found += [(4, *m.span()) for m in KEY.finditer(text) if not m[0].isdigit() and DIGIT.search(m[0])]
    return found


def label_before(text: str, end: int) -> str:
    """The whole word, perhaps in quotes, in front of a separator; empty if there is none."""
    blanks = end
    while end and blanks - end < 3 and text[end - 1] in " \t":
        end -= 1
    if end and text[end - 1] in "\"'":
        end -= 1
    start = end
    while start and (text[start - 1].isalnum() or text[start - 1] == "_"):
        start -= 1
    return text[start: end]


def labelled_values(text: str) -> Iterator[tuple[int, int, str]]:
    """``(start, end, pattern)`` of each value behind a label."""
    stop = end = 0
    for m in re.finditer("[:=]", text):
        label = label_before(text, m.start())
        if not label:
            continue
        quote = QUOTE.match(text, m.end())
        start = quote.end()
        if start >= stop:  # Values that lie in one another share their end, which is looked for once.
            stop = VALUE.match(text, start).end()
            end = stop
            while end > start and text[end - 1] in AFTER_VALUE:
                end -= 1
        if stop - start >= 4 and end > start and not text.startswith("//", start):
            yield start, end, f"{label.lower()}{m[0]}{quote[1]}"


def words_before(text: str, start: int) -> str | None:
    """The two words before a value that begins a word of its own."""
    end = start
    while end and text[end - 1] in OPENING:
        end -= 1
    if not end or text[end - 1] not in WHITE:
        return None
    size = 100
    while True:  # The first word found may be cut, so a third one is needed or the text's beginning.
        words = WORD.findall(text, max(0, end - size), end)
        if len(words) > 2 or size >= end:
            return " ".join(words[-2:]) if len(words) > 1 else None
        size *= 4


def context_hashes(contexts: list[str]) -> list[int]:
    """Hashes of pairs of words, as ``_behind_contexts`` compares them."""
    return [h for c in chunks(pa.array(contexts, pa.string()), fold=FOLD)
            for h in c.words_hash.of(c.first[:-1], c.first[1:]).view(np.int64).tolist()]


PLACE_COLUMNS = ("start", "end", "pattern", "value", "seed")
PLACES = "array<struct<start:int,end:int,pattern:string,value:long,seed:boolean>>"
PLACES_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.string()), ("value", pa.int64()), ("seed", pa.bool_())]))
FOUND = f"row_key long, spans array<struct<kind:int,start:int,end:int>>, labelled {PLACES}, contexts array<struct<context:long,value:long>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    context = pa.list_(pa.struct([("context", pa.int64()), ("value", pa.int64())]))
    for batch in slices(batches):
        spans, values, before = [], [], []
        for text in batch.column("text").to_pylist():
            found = fixed_formats(text or "")
            spans.append([dict(zip(("kind", "start", "end"), s)) for s in found])
            taken = {a for _, a, _ in found}
            values.append(_places(text, [*labelled_values(text or "")], taken))
            seeds = [(a, b, words) for _, a, b in found if (words := words_before(text, a))]
            before.append(_places(text, seeds, taken))
        hashes = iter(context_hashes([p["pattern"] for places in before for p in places]))
        before = [[{"context": next(hashes), "value": p["value"]} for p in places] for places in before]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), pa.array(spans, span), pa.array(values, PLACES_ARROW), pa.array(before, context)],
                                         ["doc_id", "row_key", "spans", "labelled", "contexts"])


def _places(text: str, places: list[tuple[int, int, str]], seeds: set[int]) -> list[dict]:
    """Rows of ``(start, end, pattern)`` with a hash of each whole value."""
    if not places:
        return []
    start, end, _ = map(np.array, zip(*places))
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    values = RangeHash(mix(codes + np.uint64(1))).of(start, end).view(np.int64).tolist()
    return [{"start": a, "end": b, "pattern": p, "value": v, "seed": a in seeds} for (a, b, p), v in zip(places, values)]


def context_table(contexts: DataFrame) -> np.ndarray:
    """A table of bits in which the lowest bits of each ``context`` mark one; at most a row for 64 bits reaches the driver."""
    marks = contexts.groupBy(F.expr(f"shiftright(context, 6) & {CONTEXT_BITS // 64 - 1}").alias("at")) \
        .agg(F.expr("bit_or(shiftleft(1L, cast(context & 63 as int)))").alias("bits")).toArrow()
    table = np.zeros(CONTEXT_BITS // 64, np.int64)
    table[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    return table.view(np.uint64)


def _marked(chunk: Chunk, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words behind two others whose context is marked in ``table``, and these contexts."""
    first = chunk.windows(3)
    hashes = chunk.words_hash.of(first, first + 2)
    hit = (table[(hashes >> np.uint64(6)) & np.uint64(len(table) - 1)] >> (hashes & np.uint64(63))) & np.uint64(1) == 1
    return first[hit] + 2, hashes[hit].view(np.int64)


def seed_contexts(texts: DataFrame, before_seeds: DataFrame) -> DataFrame:
    """``context`` of all pairs of words behind which seeds are common, from ``context, value`` of each seed."""
    seeded = before_seeds.groupBy("context").agg(F.countDistinct("value").alias("n_values"), F.count(F.lit(1)).alias("n_seeds")) \
        .where(F.col("n_values") >= MIN_SEEDS).checkpoint()
    table = context_table(seeded)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c in chunks(batch.column(0), fold=FOLD):
                context, n = np.unique(_marked(c, table)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(context), pa.array(n.astype(np.int64))], ["context", "n"])

    places = texts.select("text").mapInArrow(count, "context long, n long").groupBy("context").agg(F.sum("n").alias("n_places"))
    return seeded.join(places, "context").where(F.col("n_seeds") >= MIN_SEED_SHARE * F.col("n_places")).select("context").checkpoint()


def _behind_contexts(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """``row_key`` and place of all values behind the given contexts, hashes of two words each."""
    table = context_table(contexts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            column, found = batch.column("text"), {}
            for c in chunks(column, fold=FOLD):
                word, hashes = _marked(c, table)
                row = c.text_of_word[word]
                at = c.chars[c.starts[word]] - c.chars[c.bounds[row]]
                for r, a, h in zip((row + c.first_row).tolist(), at.tolist(), hashes.tolist()):
                    found.setdefault(r, []).append((a, str(h)))
            rows, values = [], []
            for r, places in found.items():
                text, whole = column[r].as_py(), []
                seeds = {a for _, a, _ in fixed_formats(text)}
                for a, pattern in places:
                    while text[a: a + 1] and text[a] in OPENING:
                        a += 1
                    value = VALUE.match(text, a)[0].rstrip(AFTER_VALUE)
                    if len(value) >= 4 and not value.startswith("//"):
                        whole.append((a, a + len(value), pattern))
                rows.append(r)
                values.append(_places(text, whole, seeds))
            yield pa.RecordBatch.from_arrays([batch.column("row_key").take(pa.array(rows, pa.int64())), pa.array(values, PLACES_ARROW)], ["row_key", "labelled"])

    places = texts.select("row_key", "text").mapInArrow(run, f"row_key long, labelled {PLACES}").select("row_key", F.inline("labelled"))
    # The table may mark other contexts too.
    return places.join(contexts.select(F.col("context").cast("string").alias("pattern")), "pattern", "left_semi").select("row_key", *PLACE_COLUMNS)


def trusted_patterns(labelled: DataFrame) -> DataFrame:
    """``pattern`` of all patterns that mostly stand in front of identifiers.

    ``labelled`` has ``pattern, value, seed`` for every place; a value seen often counts once.
    """
    edges = labelled.groupBy("pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed")).checkpoint()
    trust = edges.groupBy("value").agg(F.max("seed").alias("trust"))
    for _ in range(ROUNDS):
        patterns = edges.join(trust, "value").groupBy("pattern").agg((F.sum("trust") / (F.count(F.lit(1)) + 2)).alias("score"))
        trust = edges.join(patterns, "pattern").groupBy("value").agg(F.greatest(F.max("seed"), F.max("score")).alias("trust"))
    return patterns.where(F.col("score") >= MIN_TRUST).select("pattern")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, row_key, spans`` of every document, spans as ``(kind, start, end)`` in code points.

    Kinds are numbered as in ``KINDS``; an identifier found by its label never overlaps a span of a fixed
    format.  A null or empty text has no spans.  Repeated rows get equal results, and ``row_key`` is the
    hash of id and text.
    """
    checkpoint_root(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row_key"))
    found = texts.mapInArrow(_scan, f"doc_id {kind}, {FOUND}").checkpoint()
    labelled = found.select("row_key", F.inline("labelled"))
    contexts = seed_contexts(texts, found.select(F.inline("contexts")))
    labelled = labelled.unionByName(_behind_contexts(texts, contexts).checkpoint())
    new = labelled.where("not seed").join(trusted_patterns(labelled), "pattern") \
        .groupBy("row_key").agg(F.collect_set(F.struct(F.lit(KINDS.index("identifier")).alias("kind"), "start", "end")).alias("new"))
    joined = found.join(new, "row_key", "left")
    apart = F.filter(F.coalesce("new", F.array()), lambda n: ~F.exists("spans", lambda s: (s["start"] < n["end"]) & (n["start"] < s["end"])))
    return joined.select("doc_id", "row_key", F.array_sort(F.when(F.size("new") > 0, F.concat("spans", apart)).otherwise(F.col("spans"))).alias("spans"))


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span in ``text_col`` replaced by its kind in angle brackets; all columns stay."""
    spans = personal_data(docs, id_col, text_col).where(F.size("spans") > 0).select("row_key", "spans").dropDuplicates(["row_key"])
    at = docs.columns.index(text_col)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(at).to_pylist()
            for i, found in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                done, parts = 0, []
                for s in sorted(found or [], key=lambda s: (s["start"], -s["end"])):
                    if s["end"] > done:
                        parts += [texts[i][done: max(done, s["start"])], f"<{KINDS[s['kind']]}>" if s["start"] >= done else ""]
                        done = s["end"]
                if parts:
                    texts[i] = "".join([*parts, texts[i][done:]])
            columns = batch.columns[:-2]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-2])

    # Named apart from whatever columns the documents bring.
    key, found = "__mask_key", "__mask_spans"
    joined = docs.withColumn(key, F.xxhash64(id_col, text_col)).join(spans.toDF(key, found), key, "left")
    return joined.select(*docs.columns, key, found).mapInArrow(mask, docs.schema)


def found_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(read_table(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))
