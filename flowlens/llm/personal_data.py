"""Personal data in texts: fixed rules for the sure cases, boosted trees for further candidates.

The rules find e-mail and IP addresses, card and phone numbers that have their full form. Generators
with a high recall propose more spans of the same kinds: phone numbers without a leading plus, cards
with other separators, addresses with a spelt-out "at". Boosted trees judge them. They learn from
examples of known truth: sure cases rewritten into the looser forms at their place in the text, against
dates, prices, record numbers, cards with a wrong check digit and ordinary words around "at". A candidate
is added where its score is above its kind's threshold, which is calibrated for precision on held-out texts.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import ensure_checkpoint_dir
from flowlens.sources import read_table

KINDS = ("email", "ip", "card", "phone")
MAX_TRAINING_SPANS = 20_000
MIN_PRECISION = 0.99
SCORE_STEPS = 100
# Sure spans of one text that are rewritten into examples, and how often each.
REWRITTEN_SPANS = 50
REWRITINGS = 3
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Looser forms: what might be an address or a number.
_SPELT = re.compile(r"[A-Za-z0-9._%+-]{1,64}[ \[({]{1,3}at[ \])}]{1,3}[A-Za-z0-9-]{1,63}(?:(?:\.|[ \[({]{1,3}dot[ \])}]{1,3})[A-Za-z0-9-]{1,63})+", re.IGNORECASE)
_NUMBER = re.compile(r"(?<![\w.,+])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,18}(?![\w])")
CUES = re.compile(r"\b(mail|e-mail|correo|courriel|contact|kontakt|tel|phone|call|fon|mobile|móvil|card|visa|karte|carte|tarjeta|ip|host|server)\b", re.IGNORECASE)


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def sure_spans(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Every match of the fixed forms, left to right per kind, and whether it passes its check."""
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done, True
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        yield "ip", *m.span(), all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        yield "card", *m.span(), 12 <= len(digits) <= 19 and _luhn(digits)
    for m in _PHONE.finditer(text):
        yield "phone", *m.span(), 9 <= sum(c.isdigit() for c in m[0]) <= 15


def _features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a candidate. Digits in addresses are left out, as they only tell one mail host from another."""
    span = text[start:end]
    groups = re.findall("[0-9]+", span) if kind != "email" else []
    digits = "".join(groups)
    sizes = list(map(len, groups)) or [0]
    name = re.split(r"[ \[({]", span, maxsplit=1)[0]
    around = text[max(0, start - 30) : start] + " " + text[end : end + 30]
    return [
        float(KINDS.index(kind)), float(len(span)), float(len(digits)), float(len(groups)), float(max(sizes)), float(sizes[0]), float(sizes[-1]),
        float(span.count(" ")), float(span.count("-")), float(span.count(".")), float(span.count("/")), float("(" in span), float("[" in span),
        float(any(len(g) == 4 and g[:2] in ("19", "20") for g in groups)), float(len(re.findall(r"\bdot\b", span, re.IGNORECASE))), float(not name.isalpha()),
        float(bool(digits) and _luhn(digits)), float(bool(CUES.search(around))), sum(c.isdigit() for c in around) / len(around), float("=" in around or '"' in around),
    ]


def _candidates(text: str, sure: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Looser matches that overlap no sure span."""
    taken = sorted((start, end) for _, start, end in sure)
    loose = [("email", *m.span()) for m in _SPELT.finditer(text)] if re.search(r"\bat\b", text, re.IGNORECASE) else []
    for m in _NUMBER.finditer(text):
        count = sum(c.isdigit() for c in m[0])
        loose += [(kind, *m.span()) for kind, least, most in (("card", 12, 19), ("phone", 7, 15)) if least <= count <= most]
    at = 0
    for kind, start, end in sorted(loose, key=lambda span: span[1]):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or taken[at][0] >= end:
            yield kind, start, end


def _loose_form(kind: str, span: str, rng: random.Random) -> str:
    """A sure span as people write it without the marks that the fixed rules need."""
    if kind == "email":
        name, host = span.split("@", 1)
        return name + rng.choice((" at ", " [at] ", " (at) ", "(at)")) + host.replace(".", rng.choice((" dot ", " [dot] ", "(dot)", ".")))
    groups = re.findall("[0-9]+", span)
    if kind == "card":
        digits = "".join(groups)
        return rng.choice((".", "/", "  ", " -")).join(digits[k : k + 4] for k in range(0, len(digits), 4))
    if len(groups) > 2 and rng.random() < 0.7:  # without the country code
        groups = groups[1:]
        if rng.random() < 0.3:
            return f"({groups[0]}) " + "-".join(groups[1:])
    return rng.choice((" ", "-", ".", "/", "")).join(groups)


def _harmless(words: list[str], rng: random.Random) -> str:
    """A date, price, record number or phrase that has the form of a candidate but is no personal data."""
    day, month, year, hour = f"{rng.randint(1, 28):02}", f"{rng.randint(1, 12):02}", rng.randint(1950, 2040), f"{rng.randrange(24):02}"
    thousands = [str(rng.randint(1, 999)), *(f"{rng.randrange(1000):03}" for _ in range(rng.randint(2, 3)))]
    number = str(rng.randrange(10 ** rng.randint(6, 18), 10**19))[: rng.randint(7, 19)]
    phrase = f"{rng.choice(words)} at {rng.choice(words)}.{rng.choice(words)}"
    dates = (f"{year}-{month}-{day}", f"{day}.{month}.{year}", f"{month}/{day}/{year}", f"{year}-{month}-{day} {hour}", f"{year}/{number[:5]}")
    return rng.choice((rng.choice(dates), rng.choice((".", " ")).join(thousands), number, phrase))


def _examples(text: str, sure: list[tuple[str, int, int]]) -> Iterator[tuple[bool, list[float]]]:
    """Candidates of known truth, made from the sure spans of a text: whether each is personal data, and its features."""
    sure = [span for span in sure if span[0] != "ip"]
    if not sure:
        return
    rng = random.Random(text[:1000])
    words = re.findall("[A-Za-z]{2,12}", text[:5000]) or ["it"]
    for kind, start, end in rng.sample(sure, min(len(sure), REWRITTEN_SPANS)) * REWRITINGS:
        place = text.find(" ", rng.randrange(len(text))) + 1
        made = [(kind, start, end, _loose_form(kind, text[start:end], rng)), (None, place, place, _harmless(words, rng) + " ")]
        if kind == "email":
            made.append((None, start, end, f"{rng.choice(words)} at {text[start:end].split('@', 1)[1]}"))
        if kind == "card":
            wrong = str((int(text[end - 1]) + rng.randint(1, 9)) % 10)
            made += [(None, start, end, form[:-1] + wrong) for form in (text[start:end], made[0][3])]
        for truth, a, b, form in made:
            before = text[max(0, a - 40) : a]
            piece, first, last = before + form + text[b : b + 40], len(before), len(before) + len(form.rstrip())
            known = [(k, x, y) for k, x, y, good in sure_spans(piece) if good]
            for k, x, y in _candidates(piece, known):
                if (x, y) == (first, last):
                    yield k == truth, _features(piece, k, x, y)


def scan(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``id``, its ``spans``, sure ones and candidates with ``features``, ``examples`` to learn from, and its text's ``hash``."""
    spans = "spans array<struct<kind:int,start:int,end:int,sure:boolean,features:array<double>>>"
    examples = "examples array<struct<label:double,features:array<double>>>"
    numbers = pa.list_(pa.float64())
    kinds = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("sure", pa.bool_()), ("features", numbers)]))
    labelled = pa.list_(pa.struct([("label", pa.float64()), ("features", numbers)]))

    def find(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                some, out, known = batch.slice(first, 256), [], []
                for text in some.column(1).to_pylist():
                    text = text or ""
                    sure = [(kind, start, end) for kind, start, end, good in sure_spans(text) if good]
                    found = [{"kind": KINDS.index(k), "start": a, "end": b, "sure": True, "features": None} for k, a, b in sure]
                    found += [{"kind": KINDS.index(k), "start": a, "end": b, "sure": False, "features": _features(text, k, a, b)} for k, a, b in _candidates(text, sure)]
                    out.append(found)
                    known.append([{"label": float(truth), "features": features} for truth, features in _examples(text, sure)])
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(out, kinds), pa.array(known, labelled), some.column(2)], names=["id", "spans", "examples", "hash"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    return rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, {spans}, {examples}, hash long")


def accepted(rows: DataFrame) -> DataFrame:
    """The candidates in the ``spans`` of ``rows`` that the trees take for personal data.

    The trees are fitted on at most about ``MAX_TRAINING_SPANS`` examples, from half of all texts at
    most. On those of the other half each kind's threshold is the lowest score from which on
    ``MIN_PRECISION`` of the examples are personal data. A kind without such a score adds nothing, and
    neither does a table without sure spans, as it gives no examples.
    """
    seen = array_to_vector("features").alias("seen")
    candidates = rows.select("row", F.explode("spans").alias("span")).where("not span.sure").select("row", "span.*").select("row", "kind", "start", "end", seen)
    examples = rows.select("hash", F.posexplode("examples").alias("place", "example")).select("hash", "place", "example.*").select("hash", "place", "label", F.get("features", F.lit(0)).cast("int").alias("kind"), seen)
    empty = candidates.where(F.lit(False)).select("row", "kind", "start", "end")
    total = examples.count()
    if not total or candidates.isEmpty():
        return empty
    half = F.pmod(F.col("hash"), F.lit(1_000_000))
    share = min(0.5, MAX_TRAINING_SPANS / total)
    # Chosen by text and put in order, the examples are the same however the rows are partitioned.
    training = examples.where(half < int(share * 1_000_000)).repartition(1).sortWithinPartitions("hash", "place").select("label", "seen").checkpoint()
    if training.select("label").distinct().count() < 2:
        return empty
    trees = GBTClassifier(labelCol="label", featuresCol="seen", maxIter=20, maxDepth=5, seed=7).fit(training)
    step = F.floor(vector_to_array("probability")[1] * SCORE_STEPS)
    held_out = trees.transform(examples.where(half >= 500_000)).groupBy("kind", step.alias("step"))
    thresholds, counts = {}, {}
    for r in sorted(held_out.agg(F.sum("label").alias("true"), F.count(F.lit(1)).alias("n")).collect(), key=lambda r: -r["step"]):
        true, n = counts.get(r["kind"], (0, 0))
        counts[r["kind"]] = true, n = true + r["true"], n + r["n"]
        if true >= MIN_PRECISION * n:
            thresholds[r["kind"]] = r["step"]
    if not thresholds:
        return empty
    sure_enough = reduce(or_, [(F.col("kind") == kind) & (step >= least) for kind, least in thresholds.items()])
    return trees.transform(candidates).where(sure_enough).select("row", "kind", "start", "end")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text, in code points, the end exclusive.

    Returns a row per input row: ``id_col``, ``base``, the spans of the fixed rules, and ``spans``,
    these and the added ones, each an array of ``start``, ``kind`` (0 email, 1 ip, 2 card, 3 phone)
    and ``end`` in this order. Null and empty texts have none. Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = scan(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    more = accepted(rows)
    added = more.groupBy("row").agg(F.collect_set(F.struct("start", "kind", "end")).alias("added"))
    sure = F.transform(F.filter("spans", lambda s: s["sure"]), lambda s: F.struct(s["start"], s["kind"], s["end"]))
    base = F.array_sort(sure)
    both = F.when(F.col("added").isNull(), base).otherwise(F.array_sort(F.concat(base, "added")))
    return rows.join(added, "row", "left").select(F.col("id").alias(id_col), base.alias("base"), both.alias("spans"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all documents: counts per kind by the fixed rules, and every span as ``kind:start:end``."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
