"""Document fingerprints that keep every shingle hash below a fixed fraction of the range.

Because the threshold is the same for all texts, fingerprints can be merged, and
the share of one text that lies in another can be estimated however unequal their
lengths. The least hash is kept in any case, so that no text's fingerprint is empty
and short texts can still be told apart.

All expressions are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcarbon.llm.text import UPPER, texts_of

SHINGLE_WORDS = 5
KEPT_ONE_IN = 4
LONGS = 1 << 64


def _with(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words between ASCII white space, with A-Z in lower case."""
    lowered = F.translate(text, UPPER, UPPER.lower())
    return F.filter(F.split(lowered, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def threshold(kept_one_in: int) -> int:
    """Signed 64-bit hashes below this are one in ``kept_one_in``."""
    return LONGS // kept_one_in - (LONGS >> 1)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS, kept_one_in: int = KEPT_ONE_IN) -> Column:
    """Ascending distinct hashes (array of long) of the shingles of a text that fall below the threshold.

    A text with fewer words than a shingle is one shingle; one without words, also
    a null one, gives an empty array.
    """
    def of_words(w: Column) -> Column:
        last = F.greatest(F.size(w) - shingle_words, F.lit(0))
        hashes = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(w, i, shingle_words)))
        kept = _with(hashes, lambda h: F.array_append(
            F.filter(h, lambda x: x < F.lit(threshold(kept_one_in))), F.array_min(h)))
        return F.when(F.size(w) == 0, F.array().cast("array<long>")).otherwise(F.array_sort(F.array_distinct(kept)))

    return _with(words(F.coalesce(text, F.lit(""))), of_words)


def _below(hashes: Column, kept_one_in: int) -> Column:
    return F.size(F.filter(hashes, lambda x: x < F.lit(threshold(kept_one_in))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of all shingles of two texts that both have (0 to 1); two empty texts are alike."""
    shared = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - shared
    return F.when(total == 0, F.lit(1.0)).otherwise(shared / F.greatest(total, F.lit(1)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of the first text that the second has too."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.lit(1)))


def merged(a: Column, b: Column, kept_one_in: int = KEPT_ONE_IN) -> Column:
    """The fingerprint of two texts taken together."""
    both = F.array_sort(F.array_union(a, b))
    return _with(both, lambda h: F.slice(h, F.lit(1), F.greatest(_below(h, kept_one_in), F.least(F.size(h), F.lit(1)))))


def as_string(hashes: Column) -> Column:
    """Hexadecimal form of a fingerprint, 16 digits a hash."""
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_next(docs: DataFrame, columns: list[str], buckets: int) -> DataFrame:
    """Each row with next_<column> for each of ``columns``, from the next doc_id's row (after the last: the first).

    Rows are dealt to ranges of doc_id between quantiles, one shuffle in all; the
    first row of each range also goes to the end of the range before. Rows with the
    same doc_id follow each other in order of text.
    """
    shares = [i / buckets for i in range(buckets)]
    quantiles = docs.agg(F.percentile_approx("doc_id", shares, 100 * buckets).alias("q"), F.min("doc_id").alias("least"))
    found = quantiles.first()
    if found["least"] is None:
        return docs.withColumns({f"next_{c}": F.col(c) for c in columns})
    bounds = sorted({found["least"], *found["q"]})
    step = max(1, int(len(bounds) ** 0.5))
    blocks = [bounds[i:i + step] for i in range(0, len(bounds), step)]
    longs = lambda values: F.array(*[F.lit(x).cast("long") for x in values])
    upto = lambda values: F.size(F.filter(values, lambda x: x <= F.col("doc_id")))
    block = upto(longs(x[0] for x in blocks))
    inside = F.element_at(F.array(*[longs(x) for x in blocks]), F.col("block"))
    ranged = (docs.withColumn("block", block)
              .withColumn("range", (F.col("block") - 1) * step + upto(inside) - 1)
              .withColumn("opens", F.array_contains(inside, F.col("doc_id"))))
    copies = F.when(F.col("opens"), F.array(F.struct(F.col("range"), F.lit(False).alias("guest")), F.struct(
        F.pmod(F.col("range") - 1, F.lit(len(bounds))).alias("range"), F.lit(True).alias("guest")))).otherwise(
        F.array(F.struct(F.col("range"), F.lit(False).alias("guest"))))
    dealt = ranged.select(*docs.columns, F.inline(copies))
    order = Window.partitionBy("range").orderBy("guest", "doc_id", "text")
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where(~F.col("guest")).drop("range", "guest"))


def edited_fingerprints(docs: DataFrame, buckets: int) -> DataFrame:
    """Fingerprints of all texts, of the same texts with an edited second half, and how alike they are.

    The last floor(n_chars/2) characters give way to the first as many of the next
    document. Columns: doc_id, n_chars, edited (text), hashes, edited_hashes,
    near_edited, near_next.
    """
    own = texts_of(docs).withColumn("hashes", fingerprint(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring(F.col("next_text"), F.lit(1), half))
    pairs = (with_next(own, ["text", "hashes"], buckets)
             .select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "hashes",
                     likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next")))
    return (pairs.withColumn("edited_hashes", fingerprint(F.col("edited")))
            .withColumn("near_edited", likeness(F.col("hashes"), F.col("edited_hashes"))))
