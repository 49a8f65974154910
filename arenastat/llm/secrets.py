"""Finding credentials in texts: fixed forms first, then strings that read like random characters.

Two character Markov models, one of random strings and one of ordinary identifiers, are trained from
labelled samples. A long string that the first explains much better than the second is reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenastat.llm.columns import add_columns, send, slices
from arenastat.sources.tables import read_table

# Forms of credentials. "Letters in either case" means A-Z, so the patterns are ASCII-only.
ASSIGNMENT = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED, LEAST_ACCESS_KEY = 12, 18

KINDS = ("assign", "access", "hex", "random")

# Strings that the Markov models judge.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

# The models are trained on about so many documents; a string is random from this log-likelihood ratio on.
SAMPLE_DOCUMENTS = 20_000
LEAST_RATIO = 12.0

_ALPHABET = "".join(map(chr, range(33, 127)))
_CODES = np.full(128, 0, np.int64)
_CODES[[ord(c) for c in _ALPHABET]] = np.arange(1, len(_ALPHABET) + 1)
_STATES = len(_ALPHABET) + 1


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind number, end) of the fixed forms, in code points."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= LEAST_ACCESS_KEY]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)])


def _steps(value: str) -> np.ndarray:
    """The string's pairs of neighbouring characters, as places in a table; it starts from state 0."""
    codes = _CODES[np.frombuffer(value.encode("ascii", "replace"), np.uint8)]
    return np.concatenate(([0], codes[:-1])) * _STATES + codes


class MarkovRatio:
    """Log-likelihood ratio of a string under a model of random strings against one of identifiers."""

    def __init__(self, counts: np.ndarray) -> None:
        """`counts`: how often each pair of characters occurs in identifiers (row 0) and random strings (row 1)."""
        smooth = counts.reshape(2, _STATES, _STATES) + 0.5
        log_p = np.log(smooth / smooth.sum(axis=2, keepdims=True))
        self.table = (log_p[1] - log_p[0]).ravel()
        self.trained = bool(counts[0].any() and counts[1].any())

    def __call__(self, value: str) -> float:
        return float(self.table[_steps(value)].sum()) if self.trained else -np.inf


def train(samples: DataFrame) -> MarkovRatio:
    """Train on rows of (value, is_secret): each task counts pairs of characters, and Spark adds the counts up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _STATES**2), np.int64)
        for part in slices(batches):
            for value, secret in zip(part.column("value").to_pylist(), part.column("is_secret").to_pylist(), strict=True):
                if value and secret is not None:
                    np.add.at(counts[int(secret)], _steps(value), 1)
        place = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"place": pa.array(place, pa.int64()), "n": pa.array(counts.ravel()[place], pa.int64())})

    total = np.zeros(2 * _STATES**2, np.int64)
    counted = samples.select("value", "is_secret").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    for row in counted.collect():  # at most one row for each pair of characters and label
        total[row.place] = row.n
    return MarkovRatio(total.reshape(2, -1))


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Values of known credential forms (is_secret) and the other long strings of a sample of documents."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for text in filter(None, part.column("text").to_pylist()):
                spans = known_forms(text)
                secret = {m[2] for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_ASSIGNED}
                secret |= {text[a:b] for a, kind, b in spans if kind}
                rows += [(value, True) for value in secret]
                rows += [(v, False) for v in set(re.findall(r"[A-Za-z0-9+/_=-]{8,}", text)) if not any(s in v for s in secret)]
            yield pa.RecordBatch.from_pydict({
                "value": pa.array([r[0] for r in rows], pa.string()), "is_secret": pa.array([r[1] for r in rows], pa.bool_())
            })

    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    place = F.pmod(F.xxhash64(F.lit("secret sample"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    return docs.where(F.coalesce(place, F.lit(0.0)) < share).select("text").mapInArrow(take, "value string, is_secret boolean")


def spans_of(text: str | None, ratio: MarkovRatio) -> list[tuple[int, int, int]]:
    """All spans of one text, by start and kind; of strings that overlap a known form, the parts outside it are judged."""
    if not text:
        return []
    found = known_forms(text)
    added = []
    for m in CANDIDATE.finditer(text):
        at = m.start()
        for a, b in [(a, b) for a, _, b in found if a < m.end() and m.start() < b] + [(m.end(), m.end())]:
            if at < a and ratio(text[at:a]) >= LEAST_RATIO:
                added.append((at, 3, a))
            at = max(at, b)
    return sorted(found + added)


_SPANS = T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.LongType()).add("end", T.LongType()))


def find_secrets(docs: DataFrame, ratio: MarkovRatio, text: str = "text") -> DataFrame:
    """Add `secrets`, the spans found in each whole text, as (kind, start, end) in code points, end exclusive.

    A null or empty text has none. A column named `secrets` is replaced.
    """
    shared = send(docs.sparkSession, ratio)

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        rows = [
            [{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in spans_of(value, shared())]
            for value in part.column(text).to_pylist()
        ]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return {"secrets": pa.array(rows, kind)}

    return add_columns(docs, compute, {"secrets": _SPANS})


def redact(docs: DataFrame, ratio: MarkovRatio, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in `text` by a mark and keep all other columns; `n_chars`, if there, is counted anew."""
    shared = send(docs.sparkSession, ratio)

    def clean(value: str | None) -> str | None:
        out, at = [], 0
        for a, _, b in spans_of(value, shared()):
            if a >= at:
                out += [value[at:a], mark]
            at = max(at, b)
        return value if not out else "".join(out) + value[at:]

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"text": pa.array([clean(v) for v in part.column("text").to_pylist()], pa.string())}

    cleaned = add_columns(docs, compute, {"text": T.StringType()})
    counted = {"n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return cleaned.withColumns(counted).select(docs.columns)


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts by fixed form, a digest of their spans, and all spans as text.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the fixed forms' spans) and spans.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    ratio = train(labelled_samples(docs))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("secrets", lambda s: s["kind"] != "random")
    return find_secrets(docs, ratio).select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(joined(fixed), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
