"""Bottom-k sketches of word shingles, with DataFrame functions only.

A text's sketch is the k smallest distinct hashes of its shingles. Sketches of
parts merge to the sketch of the whole, and two of them estimate how alike
their texts are, how much of one is in the other and how many distinct
shingles there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes kept per sketch; the error of a resemblance is at most about 0.5 / sqrt(k).
SKETCH_SIZE = 128


def with_sketch(df: DataFrame, text: str, sketch: str, size: int = 5, k: int = SKETCH_SIZE) -> DataFrame:
    """Add the sketch of column ``text`` as ``sketch array<long>``, in ascending order.

    Shingles are runs of ``size`` words between ASCII white space, with A-Z in
    lower case. A shorter text is one shingle; a text without words, or null,
    has an empty sketch.
    """
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(lowered, r"[ \t-\r]+"), lambda word: word != "")
    hashed = df.withColumn("_words", F.transform(words, lambda word: F.xxhash64(word)))
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - size, F.lit(0)))

    def shingle(at: Column) -> Column:
        return F.xxhash64(*(F.get(F.col("_words"), at + i) for i in range(size)))

    smallest = F.slice(F.sort_array(F.array_distinct(F.transform(starts, shingle))), 1, k)
    none = F.array().cast("array<long>")
    return hashed.withColumn(sketch, F.when(F.size("_words") > 0, smallest).otherwise(none)).drop("_words")


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of both texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of all distinct shingles that both texts have; 1 for two empty texts."""
    merged = merge(a, b, k)
    shared = F.size(F.array_intersect(merged, F.array_intersect(a, b)))
    return F.when(F.size(merged) == 0, 1.0).otherwise(shared / F.size(merged))


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    # Where the k-th smallest of all 2^64 hashes lies tells how densely they are spread.
    share = (F.element_at(sketch, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if it has none."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(sketch: Column) -> Column:
    """A sketch as one string of hexadecimal hashes."""
    return F.array_join(F.transform(sketch, lambda value: F.hex(value)), " ")


def with_next(docs: DataFrame, id_column: str, columns: list[str], rows_per_range: int = 2000) -> DataFrame:
    """Add ``next_<column>``: values of the row with the next larger id, the first row's for the last.

    Ids are cut into ranges of about ``rows_per_range`` rows that are ordered in
    parallel; only the last row of a range takes its follower from another one.
    """
    bounds = docs.agg(F.min(id_column), F.max(id_column), F.count("*")).first()
    low, high, rows = (value or 0 for value in bounds)
    width = max(1, (high - low + 1) * rows_per_range // max(1, rows))
    ranged = docs.withColumn("_range", F.floor((F.col(id_column) - low) / width))
    row = F.struct(*columns)
    inside = Window.partitionBy("_range").orderBy(id_column, *columns)
    ordered = ranged.select(
        "*", F.lead(row).over(inside).alias("_next"), F.row_number().over(inside).alias("_at")
    )
    # The last row of a range is followed by the head of the next one; after the last comes the first.
    following = F.coalesce(F.lead("_range").over(Window.orderBy("_range")), F.lit(0))
    seams = ranged.select("_range").distinct().select(F.col("_range").alias("_before"), following.alias("_range"))
    heads = ordered.where("_at = 1").select("_range", row.alias("_head")).join(seams, "_range")
    looked_up = ordered.join(
        heads.select(F.col("_before").alias("_range"), "_head"), "_range", "left"
    )
    follower = F.coalesce("_next", "_head")
    return looked_up.select(
        *docs.columns, *(follower[column].alias(f"next_{column}") for column in columns)
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form, and how alike they are.

    The edit replaces the last half of a text's characters by as many from the
    start of the next document by id (the first one after the last). Reads
    ``doc_id`` and ``text`` and ignores other columns; null counts as empty.
    Returns one row per row: ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``. Equal texts have equal
    fingerprints, two empty ones a likeness of 1.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(with_sketch(texts, "text", "sketch"), "doc_id", ["text", "sketch"])
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half)
    )
    both = with_sketch(
        pairs.select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "sketch", "next_sketch"),
        "edited",
        "edited_sketch",
    )
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
