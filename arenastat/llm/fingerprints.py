"""Document fingerprints for comparing texts of very unequal length.

A text's sketch keeps every hash of its word shingles that lies below a fixed fraction of the hash range. All sketches
are complete below that limit, whatever the length of their texts, so sketches of parts can be merged, and a short
text can be looked for in a long one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
FRACTION = 1 / 4
# Hashes are spread evenly over all 64-bit whole numbers.
LIMIT = int(-(2**63) + FRACTION * 2**64)


def _unused(df: DataFrame, name: str) -> str:
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def add_sketch(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sketch of a text: `hashes`, sorted, and `whole`, one hash over all shingles in order.

    Words are separated by white space, in lower case. A text with fewer than five words has one shingle of them all; a
    null text, or one without words, has none. An own column called `name` is replaced.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c != name]
    words, shingles = _unused(df, "words"), _unused(df, "shingles")
    hashes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)),
    )
    kept = F.sort_array(F.array_distinct(F.filter(shingles, lambda h: h < LIMIT)))
    return (
        df.select(*others, F.coalesce(F.filter(F.split(F.lower(F.col(text)), r"\s+"), lambda w: w != ""), F.array()).alias(words))
        .select(*others, F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<bigint>")).alias(shingles))
        .select(*others, F.struct(F.xxhash64(shingles).alias("whole"), kept.alias("hashes")).alias(name))
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of both texts that they have in common.

    Texts with equal shingles are wholly alike. Of unlike texts so short that neither has a hash below the limit,
    nothing in common is known: 0.
    """
    both = F.size(F.array_intersect(a["hashes"], b["hashes"]))
    all_ = F.size(a["hashes"]) + F.size(b["hashes"]) - both
    return F.when(a["whole"] == b["whole"], 1.0).when(all_ == 0, 0.0).otherwise(both / all_)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 0 if the first has no hash and they are unlike."""
    own = F.size(a["hashes"])
    both = F.size(F.array_intersect(a["hashes"], b["hashes"]))
    return F.when(a["whole"] == b["whole"], 1.0).when(own == 0, 0.0).otherwise(both / own)


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts together, but for shingles that span both."""
    hashes = F.sort_array(F.array_union(a["hashes"], b["hashes"]))
    return F.struct(F.xxhash64(a["whole"], b["whole"]).alias("whole"), hashes.alias("hashes"))


def as_text(sketch: Column) -> Column:
    """The sketch as text: its hashes in hexadecimal, joined by colons, after the one over all shingles."""
    return F.array_join(F.transform(F.concat(F.array(sketch["whole"]), sketch["hashes"]), lambda h: F.lower(F.hex(h))), ":")
