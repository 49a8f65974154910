"""Fill-in-the-middle training texts, made from seekable compressed frames.

A text is stored as independent zstandard frames, each with the number of code points up to its end. To take a
piece out of a text, only the frames that hold a cut are decompressed; the others are moved as they are. So a text is
rearranged, and read for its digest, without ever being whole in a Python worker.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from arenastat.llm.columns import add_columns
from arenastat.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Out of 100 texts, so many stay plain, and of the others so many put the suffix first.
PLAIN, SUFFIX_FIRST = 10, 20
SEED = 1

FRAME_BYTES = 1 << 16

_FRAMES = T.ArrayType(T.StructType([T.StructField("upto", T.LongType()), T.StructField("data", T.BinaryType())]))
_MARK = re.compile(rb"<[PSM]>")


def _starts(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text start a code point."""
    return (data & 0xC0) != 0x80


class Frames:
    """A text as compressed frames and the number of code points up to the end of each."""

    def __init__(self, upto: list[int], data: list[bytes]) -> None:
        self.upto, self.data = upto, data

    def __len__(self) -> int:
        return self.upto[-1] if self.upto else 0

    @classmethod
    def of(cls, parts: Iterable[bytes | memoryview]) -> Frames:
        """Frames of the parts of a text, none of which splits a code point."""
        pack = zstandard.ZstdCompressor(level=1).compress
        upto, data, n = [], [], 0
        for part in parts:
            if len(part):
                n += int(np.count_nonzero(_starts(np.frombuffer(part, np.uint8))))
                upto.append(n)
                data.append(pack(part))
        return cls(upto, data)

    @classmethod
    def of_text(cls, text: memoryview) -> Frames:
        def parts() -> Iterator[memoryview]:
            at = 0
            while at < len(text):
                end = min(len(text), at + FRAME_BYTES)
                while end < len(text) and text[end] & 0xC0 == 0x80:
                    end += 1
                yield text[at:end]
                at = end

        return cls.of(parts())

    @classmethod
    def joined(cls, texts: Iterable[Frames]) -> Frames:
        upto, data, n = [], [], 0
        for text in texts:
            upto += [n + u for u in text.upto]
            data += text.data
            n += len(text)
        return cls(upto, data)

    def read(self) -> Iterator[bytes]:
        return map(zstandard.ZstdDecompressor().decompress, self.data)

    def cut(self, at: int) -> tuple[Frames, Frames]:
        """The first `at` code points and the rest; only a frame that holds the cut is decompressed."""
        i = bisect_right(self.upto, at)
        before = self.upto[i - 1] if i else 0
        left, right = Frames(self.upto[:i], self.data[:i]), Frames([u - at for u in self.upto[i:]], self.data[i:])
        if at == before or i == len(self.data):
            return left, right
        frame = zstandard.ZstdDecompressor().decompress(self.data[i])
        place = int(np.flatnonzero(_starts(np.frombuffer(frame, np.uint8)))[at - before])
        right.upto, right.data = right.upto[1:], right.data[1:]
        rest = Frames.of([frame[place:]])
        return Frames.joined([left, Frames.of([frame[:place]])]), Frames(rest.upto + right.upto, rest.data + right.data)

    def marks(self) -> dict[bytes, int]:
        """How many code points come before each mark."""
        found, held, n = {}, b"", 0
        for frame in self.read():
            frame = held + frame
            starts = _starts(np.frombuffer(frame, np.uint8))
            for mark in _MARK.finditer(frame):
                found[mark[0]] = n + int(np.count_nonzero(starts[: mark.start()]))
            held = frame[-2:]
            n += int(np.count_nonzero(starts[: len(frame) - len(held)]))
        return found


def rearranged(text: Frames, marked: bool, doc_id: int | None, seed: int) -> tuple[str, int | None, int | None, Frames]:
    """Form, length of prefix and middle, and the rearranged text. `marked` tells whether the text holds a mark itself."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, plain, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not n or marked or plain % 100 >= 100 - PLAIN:
        return "plain", None, None, text
    first, second = sorted((one % (n + 1), other % (n + 1)))
    start, suffix = text.cut(second)
    prefix, middle = start.cut(first)
    parts = {PREFIX: prefix, SUFFIX: suffix, MIDDLE: middle}
    form = "spm" if order % 100 < SUFFIX_FIRST else "psm"
    marks = (SUFFIX, PREFIX, MIDDLE) if form == "spm" else (PREFIX, SUFFIX, MIDDLE)
    return form, first, second - first, Frames.joined(f for m in marks for f in (Frames.of([m]), parts[m]))


def restored(output: Frames, form: str) -> Frames:
    """The text that a rearranged one was made from."""
    if form == "plain":
        return output
    parts, rest = {}, output
    for mark, at in sorted(output.marks().items(), key=lambda found: -found[1]):
        rest, part = rest.cut(at)
        parts[mark] = part.cut(len(mark))[1]
    return Frames.joined(parts[m] for m in (PREFIX, MIDDLE, SUFFIX))


def _frames_column(texts: list[Frames]) -> pa.Array:
    ends = np.cumsum([0, *(len(t.data) for t in texts)])
    upto = pa.array([u for t in texts for u in t.upto], pa.int64())
    data = pa.array([d for t in texts for d in t.data], pa.binary())
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([upto, data], ["upto", "data"]))


def _frames(column: pa.Array) -> Iterator[Frames]:
    for value in column:
        parts = value.as_py() or []
        yield Frames([p["upto"] for p in parts], [p["data"] for p in parts])


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Rearrange documents (doc_id, text) so that a model learns to fill in their middle.

    The text column is replaced by `frames`, the rearranged text (see `texts` for plain text), and `n` (code points of
    the original), `form`, `prefix_chars` and `middle_chars` are added; own columns of these names are replaced. Form
    `psm` is prefix, suffix, middle, each after its mark; `spm` has the suffix first. Texts that are empty or hold a
    mark themselves stay `plain`, as do some by chance. The draw follows from seed and doc_id alone, so it is the same
    on every run. A null text counts as empty; rows without doc_id are drawn alike.
    """

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        made = []
        for text, doc_id in zip(part.column("text"), part.column("doc_id").to_pylist(), strict=True):
            raw = memoryview(text.as_buffer() if text.is_valid else b"")
            frames = Frames.of_text(raw)
            made.append((len(frames), *rearranged(frames, _MARK.search(raw) is not None, doc_id, seed)))
        n, form, prefix, middle, output = zip(*made, strict=True)
        return {
            "n": pa.array(n, pa.int64()), "form": pa.array(form, pa.string()),
            "prefix_chars": pa.array(prefix, pa.int64()), "middle_chars": pa.array(middle, pa.int64()),
            "frames": _frames_column(output),
        }

    whole = T.LongType()
    kinds = {"n": whole, "form": T.StringType(), "prefix_chars": whole, "middle_chars": whole, "frames": _FRAMES}
    return add_columns(docs, compute, kinds).drop("text")


def texts(rearranged: DataFrame) -> DataFrame:
    """Replace the column `frames` by the text it holds, as `text`."""

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"text": pa.array([b"".join(f.read()).decode() for f in _frames(part.column("frames"))], pa.string())}

    return add_columns(rearranged, compute, {"text": T.StringType()}).drop("frames")


def digests(rearranged: DataFrame) -> DataFrame:
    """Replace the column `frames` by `output_sha256`, of its text, and `restored_sha256`, of the text rebuilt from it."""

    def digest(frames: Frames) -> str:
        total = hashlib.sha256()
        for data in frames.read():
            total.update(data)
        return total.hexdigest()

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        output, back = [], []
        for frames, form in zip(_frames(part.column("frames")), part.column("form").to_pylist(), strict=True):
            output.append(digest(frames))
            back.append(digest(restored(frames, form)))
        return {"output_sha256": pa.array(output, pa.string()), "restored_sha256": pa.array(back, pa.string())}

    kinds = {"output_sha256": T.StringType(), "restored_sha256": T.StringType()}
    return add_columns(rearranged, compute, kinds).drop("frames")


def infill_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Rearrange every document, and digest the result and the text rebuilt from it."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return digests(fill_in_middle(docs))
