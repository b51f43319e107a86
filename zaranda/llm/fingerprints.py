"""Bottom-k sketches of word shingles (Broder 1997; Beyer et al. 2007), in built-in functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zaranda.llm.text import let, extract_words

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomKSketcher:
    """A sketch is the ``size`` smallest distinct shingle hashes of a text, in ascending order.

    Shingles are runs of ``shingle_words`` lower-cased words; a shorter text is one shingle. A null
    text, or one without words, has the empty sketch. A sketch that is not full holds its whole
    set, and estimates from such sketches are exact. Otherwise their standard error is about
    ``1 / sqrt(size)`` at most, however long the texts are.
    """

    size: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.size < 2 or self.shingle_words < 1:
            raise ValueError(
                "A sketch needs at least two hashes, and a shingle one word."
            )

    def sketch(self, text: Column | str) -> Column:
        """The sketch of a whole text, as an array of non-negative longs."""
        word_hashes = F.transform(
            extract_words(F.lower(text)), lambda word: F.xxhash64(word)
        )
        return self._smallest(let(word_hashes, self._shingle_hashes))

    def merge(self, *sketches: Column) -> Column:
        """The sketch of the union of the sketched sets."""
        return self._smallest(F.concat(*sketches))

    def merge_parts(
        self, parts: DataFrame, key: str, sketch: str = "sketch"
    ) -> DataFrame:
        """One row of ``key`` and merged ``sketch`` for each key, null included.

        Parts of a text give the sketch of the whole if each repeats the last ``shingle_words - 1``
        words of the one before. Null sketches count as empty. Every task keeps only its smallest
        hashes of a key before they meet, so a key may have any number of parts.
        """
        hashes = parts.select(
            F.col(key).alias("key"), F.explode_outer(sketch).alias("hash")
        )
        place = F.row_number().over(
            Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
        )
        smallest = (
            hashes.distinct()
            .withColumn("place", place)
            .filter(F.col("place") <= self.size)
        )
        return (
            smallest.groupBy("key")
            .agg(F.sort_array(F.collect_list("hash")))
            .toDF(key, sketch)
        )

    def distinct_count(self, sketch: Column) -> Column:
        """The estimated number of distinct shingles."""
        estimate = (self.size - 1) * (float(_MAX_HASH) / self._horizon(sketch))
        return F.when(F.size(sketch) < self.size, F.size(sketch)).otherwise(estimate)

    def resemblance(self, left: Column, right: Column) -> Column:
        """The estimated Jaccard similarity of two sets; 1 when both are empty."""
        union = self._known(F.array_union(left, right), left, right)
        return F.coalesce(
            F.try_divide(F.size(F.array_intersect(left, right)), union), F.lit(1.0)
        )

    def containment(self, part: Column, whole: Column) -> Column:
        """The estimated share of the shingles of ``part`` that ``whole`` has too.

        It is 1 for an empty part, and null when the whole is so much larger that its sketch says
        nothing about any hash of the part. The error grows with the ratio of their sizes.
        """
        share = F.try_divide(
            F.size(F.array_intersect(part, whole)), self._known(part, part, whole)
        )
        return F.when(F.size(part) == 0, 1.0).otherwise(share)

    def _shingle_hashes(self, word_hashes: Column) -> Column:
        def shingle(start: Column) -> Column:
            members = (
                F.get(word_hashes, start + step) for step in range(self.shingle_words)
            )
            return F.shiftrightunsigned(F.xxhash64(*members), 1)

        last_start = F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
        shingles = F.transform(F.sequence(F.lit(0), last_start), shingle)
        return F.when(F.size(word_hashes) > 0, shingles).otherwise(word_hashes)

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.size)

    def _horizon(self, sketch: Column) -> Column:
        """The value up to which a sketch holds every hash of its set."""
        return F.coalesce(F.get(sketch, self.size - 1), F.lit(_MAX_HASH))

    def _known(self, hashes: Column, left: Column, right: Column) -> Column:
        """How many of the hashes lie where both sketches are complete."""
        horizon = F.least(self._horizon(left), self._horizon(right))
        return let(
            horizon,
            lambda limit: F.size(F.filter(hashes, lambda value: value <= limit)),
        )


def to_hex(sketch: Column) -> Column:
    """A sketch as text, 16 hexadecimal digits for each hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def from_hex(fingerprint: Column) -> Column:
    """The sketch that :func:`to_hex` wrote."""
    digits = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(digits, lambda value: F.conv(value, 16, 10).cast("long"))


def fingerprint_documents(
    docs: DataFrame, sketcher: BottomKSketcher = BottomKSketcher()
) -> DataFrame:
    """``doc_id``, ``sketch`` and estimated ``n_shingles`` of every row, repeats and nulls too."""
    sketched = docs.select("doc_id", sketcher.sketch("text").alias("sketch"))
    return sketched.withColumn("n_shingles", sketcher.distinct_count(F.col("sketch")))
