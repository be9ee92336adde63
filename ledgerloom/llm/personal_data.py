"""Personal data in texts: proposed spans, judged by boosted trees.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers as
they are usually written. Loose generators propose further spans, which may
overlap: card numbers with other separators, phone numbers without ``+``,
spelled-out e-mail addresses. Boosted trees judge a span by its format and its
surroundings. They learn from the corpus itself: what the strict patterns find
is rewritten into the loose forms where it stands, against candidates that fail
a check or plainly are something else, such as dates, amounts and order numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.boosting import BoostedTrees, boost
from ledgerloom.llm.shared import saved

KINDS = ("email", "ip", "card", "phone")
# Documents whose candidates the trees learn from, chosen by a hash of the text.
FIT_ROWS = 20_000
# Candidates in them to learn from.
FIT_EXAMPLES = 200_000
# Share of accepted spans that must be right, on candidates kept out of the fit.
PRECISION = 0.99

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Loose generators: any long run of digits, and addresses spelled with "at" and "dot".
_NUMBER = re.compile(r"[+(]?[0-9](?:[\x20()./_-]{0,3}[0-9]){7,}")
_SPELLED = re.compile(r"[\w.+-]{1,64}\s?[\[(]?\b(?:at|AT)\b[\])]?\s?[\w-]{1,64}(?:\s?[\[(]?\b(?:dot|DOT)\b[\])]?\s?[\w-]{2,63})+")

_TOP_LEVEL = frozenset("com org net edu gov mil int info biz dev app".split())
# What a number plainly is if it isn't personal: a date, a span of years, an amount, or what its surroundings call it.
_OTHER_FORM = re.compile(
    r"(?:19|20)[0-9]{2}([-./])[0-9]{1,2}\1[0-9]{1,2}(?![0-9])|[0-9]{1,2}([-./])[0-9]{1,2}\2(?:19|20)[0-9]{2}(?![0-9])"
    r"|(?:1[5-9]|20)[0-9]{2}[\x20/-]{1,3}(?:1[5-9]|20)[0-9]{2}\Z|[0-9]{1,3}\.[0-9]{5,}\Z|[1-9][0-9]{0,2}(?:\.[0-9]{3})+\Z")
_OTHER_BEFORE = re.compile(r"(?:\b(?:no|nr|id|ref|order|invoice|isbn|issn|version|account|serial|item|sku)\b[\s.:#]*|[#$€£=/_]\s?)\Z", re.I)
_OTHER_AFTER = re.compile(r"\s?(?:[%$€£]|(?:USD|EUR|GBP|kg|km|bytes)\b)")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the usual forms, ordered by kind and start."""
    found, at = [], 0
    while (sign := text.find("@", at)) >= 0:
        start = sign
        while start > at and _LOCAL.match(text, start - 1):
            start -= 1
        match = _DOMAIN.match(text, sign) if start < sign else None
        if match:
            found.append((0, start, match.end()))
        at = match.end() if match else sign + 1
    if not re.search("[0-9]", text):
        return found
    for match in _DOTTED.finditer(text):
        if match[0].count(".") >= 3:
            parts, start = match[0].split("."), match.start()
            for i in range(0, len(parts) - 3, 4):
                four = parts[i:i + 4]
                end = start + sum(map(len, four)) + 3
                if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                    found.append((1, start, end))
                start = end + 1
    for match in _CARD.finditer(text):
        if len(match[0]) >= 16 and 16 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            found.append((2, *match.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def loose_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything that might be personal data."""
    found = []
    for match in _NUMBER.finditer(text):
        n = len(_digits(match[0]))
        if n <= 15:
            found.append((3, *match.span()))
        if 13 <= n <= 19:
            found.append((2, *match.span()))
    if "dot" in text or "DOT" in text:
        found += [(0, *m.span()) for m in _SPELLED.finditer(text)]
    return found


def _suffix(address: str) -> int:
    """2 for a spelled-out address under a common top-level domain, 1 for one that may end in a country's, else 0."""
    last = re.split(r"\W+", address.rstrip(")]"))[-1].lower()
    return 2 if last in _TOP_LEVEL else int(len(last) == 2 and last.isalpha())


def something_else(text: str, kind: int, start: int, end: int) -> bool:
    """Whether a candidate fails its kind's check or plainly stands for something else."""
    if kind == 0:
        return not _suffix(text[start:end])
    before, after = text[max(0, start - 24):start], text[end:end + 24]
    return (kind == 2 and not luhn(_digits(text[start:end])) or before[-1:].isalnum() or after[:1].isalnum()
            or bool(_OTHER_FORM.match(text[start:end]) or _OTHER_BEFORE.search(before) or _OTHER_AFTER.match(after)))


def traits(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format and surroundings of a span, as numbers."""
    span, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 24]
    if kind == 0:
        name = re.split(r"\s?[\[(]?\b(?:at|AT)\b", span)[0]
        return [kind, _suffix(span), float("[" in span or "(" in span), float(bool(re.search(r"[0-9._+-]", name))), *[0.0] * 13]
    digits = _digits(span)
    groups = re.findall(r"[0-9]+", span)
    near = before + after
    return [
        kind, len(digits), float(13 <= len(digits) <= 19 and luhn(digits)), len(set(digits)), len(groups), max(map(len, groups), default=0),
        float(span[:1] == "+" or span[:2] == "00"), float("(" in span), span.count("."), sum(c in " -" for c in span), len(span) - len(digits),
        float(before[-1:].isalnum()), float(after[:1].isalnum()), sum(c.isdigit() for c in near) / (len(near) + 1),
        sum(c.isalpha() for c in near) / (len(near) + 1), float(before[-1:] in "\"'=#/_"), float(something_else(text, kind, start, end)),
    ]


@dataclass
class Judge:
    trees: BoostedTrees
    thresholds: dict[int, float]  # of each kind

    def added(self, text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Loose spans that are accepted, best first, without overlaps among them or with the strict ones."""
        loose = _apart(loose_spans(text), sorted((s, e) for _, s, e in strict))
        if not loose:
            return []
        p = self.trees.probability(np.array([traits(text, *c) for c in loose]))
        accepted, end = [], -1
        good = [(c, q) for c, q in zip(loose, p) if q >= self.thresholds.get(c[0], 2.0)]
        for c, _ in sorted(good, key=lambda x: (x[0][1], -x[1])):
            if c[1] >= end:
                accepted.append(c)
                end = c[2]
        return accepted


def _apart(spans: list[tuple[int, int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Spans that overlap none of the sorted ones."""
    if not spans or not taken:
        return spans
    starts, ends = np.array([s for s, _ in taken]), np.maximum.accumulate([e for _, e in taken])
    before = np.searchsorted(starts, [c[2] for c in spans])
    return [c for c, k in zip(spans, before) if k == 0 or ends[k - 1] <= c[1]]


def _checked(digits: str) -> str:
    """The digits with the check digit that makes them a card number."""
    return next(digits + c for c in "0123456789" if luhn(digits + c))


def loose_forms(kind: int, span: str, words: list[str]) -> list[tuple[str, str, str, int]]:
    """(before, form, after, label): other ways to write a strict span, and similar things that aren't personal data.

    ``words`` are ordinary words of the text, for phrases that only look like a spelled-out address.
    """
    if kind == 0:
        name, domain = span.split("@")
        plain, labels = re.sub(r"[^A-Za-z].*", "", name) or "x", domain.split(".")
        country = [*labels[:-1], "de"]
        forms = [(n, at, dot, d) for n, d in ((name, labels), (plain, labels), (name, country)) for at, dot in ((" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"))]
        forms.append((plain, " [at] ", " [dot] ", country))
        phrases = [f"{a} at {b} dot {c}" for a, b, c in zip(words, words[1:], words[2:])]
        return [("", n + at + dot.join(d), "", 1) for n, at, dot, d in forms] + [("", p, "", 0) for p in phrases]
    digits = _digits(span)
    if kind == 2:
        def written(d: str) -> list[str]:
            fours = [d[i:i + 4] for i in range(0, len(d), 4)]
            return [sep.join(fours) for sep in (".", "/", "_", " - ", "  ")]
        short, wrong = _checked(digits[:14]), digits[:-1] + str((int(digits[-1]) + 1) % 10)
        right = [*written(digits), short, f"{short[:4]} {short[4:10]} {short[10:]}"]
        failed = short[:-1] + str((int(short[-1]) + 1) % 10)
        return [("", f, "", 1) for f in right] + [("", f, "", 0) for f in (*written(wrong), wrong, failed)] + [("id ", short, "", 0), ("a", short, "f", 0)]
    groups = re.findall(r"[0-9]+", span)
    own = groups[1:] if len(groups) > 1 and len(groups[0]) <= 3 else [digits[-10:-7], digits[-7:-4], digits[-4:]]
    area, rest = own[0], own[1:]
    joined = "".join(own)
    right = [f"({area}) {'-'.join(rest)}", "-".join(own), ".".join(own), " ".join(own), joined, f"0{area}/{''.join(rest)}", f"0{area} {''.join(rest)}", f"00{' '.join(groups)}"]
    other = [("no. ", joined, ""), ("#", joined, ""), ("a", joined, "f"), ("$", joined, ""), ("", joined, " EUR"), ("order ", "-".join(own), ""),
             ("", f"20{digits[-2:]}-0{int(digits[-3]) % 9 + 1}-1{digits[-4]}", ""), ("", f"19{digits[-2:]}-20{digits[-4:-2]}", ""), ("", f"{digits[0]}.{joined}", "")]
    return [("", f, "", 1) for f in right] + [(*f, 0) for f in other]


def examples(text: str) -> list[list[float]]:
    """Traits and label of candidates like those that the trees will judge.

    Strict spans are rewritten into loose forms where they stand. Of the
    text's own loose candidates, only those that fail a check or plainly are
    something else are taken, as 0; the others may be personal data.
    """
    strict, found = strict_spans(text), []
    for kind, start, end in strict:
        before, after = text[max(0, start - 24):start], text[end:end + 24]
        if kind == 1 or before[-1:].isalnum() or after[:1].isalnum():
            continue
        words = re.findall(r"[^\W\d_]{2,}", text[max(0, start - 60):start])[1:] if kind == 0 else []
        for left, form, right, label in loose_forms(kind, text[start:end], words):
            around = before + left + form + right + after
            span = (kind, len(before + left), len(before + left + form))
            if span in loose_spans(around):
                found.append([*traits(around, *span), float(label)])
    own = _apart(loose_spans(text), sorted((s, e) for _, s, e in strict))
    return found + [[*traits(text, *c), 0.0] for c in own if something_else(text, *c)]


def learn(docs: DataFrame, text_col: str = "text", most: int = FIT_ROWS, most_examples: int = FIT_EXAMPLES) -> Judge:
    """Trees and thresholds from about ``most`` whole documents at most, chosen by a hash of their text.

    Of their candidates about ``most_examples`` at most are fitted, chosen by a hash of their traits.

    A kind whose threshold can't reach ``PRECISION`` on the candidates kept
    out of the fit adds no spans.
    """
    part = min(1.0, most / max(docs.count(), 1))
    picked = docs.select(F.coalesce(text_col, F.lit("")).alias("text")).where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(part * 1_000_000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [e for t in batch.column(0).to_pylist() for e in examples(t)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["row"])

    found = saved(picked.mapInArrow(run, "row array<double>"), "examples")
    part = min(1.0, most_examples / max(found.count(), 1))
    fitted = found.where(F.pmod(F.xxhash64("row"), F.lit(1_000_000)) < int(part * 1_000_000)).toArrow().column(0)
    rows = fitted.combine_chunks().flatten().to_numpy().reshape(len(fitted), -1)
    rows = rows[np.lexsort(rows.T[::-1])] if len(rows) else rows
    if not len(rows):
        return Judge(BoostedTrees(1), {})
    held = np.arange(len(rows)) % 4 == 0
    trees = boost(rows[~held, :-1], rows[~held, -1])
    p, y, kind = trees.probability(rows[held, :-1]), rows[held, -1], rows[held, 0]
    thresholds = {}
    for k in range(len(KINDS)):
        order = np.argsort(-p[kind == k])
        q, right = p[kind == k][order], np.cumsum(y[kind == k][order])
        fine = np.flatnonzero((right >= PRECISION * np.arange(1, len(right) + 1)) & (q >= 0.5))
        if len(fine):
            thresholds[k] = float(q[fine[-1]])
    return Judge(trees, thresholds)


def _text_of(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in sorted(spans))


def personal_spans(docs: DataFrame, judge: Judge, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``id``, ``strict`` and ``added`` spans (kind:start:end, comma-joined) and counts of strict ones.

    Offsets count code points, ends are exclusive. NULL counts as an empty text,
    repeated rows are searched one by one, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(judge)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            strict = [strict_spans(t) for t in texts]
            spans = [s + shared.value.added(t, s) for t, s in zip(texts, strict)]
            counts = [pa.array([sum(k == i for k, _, _ in s) for s in strict], pa.int64()) for i in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(map(_text_of, strict), pa.string()), pa.array(map(_text_of, spans), pa.string())],
                ["id", *KINDS, "strict", "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {id_type}, {', '.join(f'{k} long' for k in KINDS)}, strict string, spans string")


def redact(text: str, spans: str) -> str:
    """The text with each span replaced by its kind in brackets."""
    cuts = sorted(((int(s), int(e), k) for k, s, e in (x.split(":") for x in spans.split(",") if x)), key=lambda c: (c[0], -c[1]))
    out, at = [], 0
    for start, end, kind in cuts:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the strict spans, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = personal_spans(docs, learn(docs))
    return found.select(F.col("id").alias("doc_id"), *(F.col(k).alias(f"n_{k}") for k in KINDS),
                        F.sha2("strict", 256).alias("base_sha256"), "spans")
