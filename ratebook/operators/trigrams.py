"""An inverted trigram index for wildcard searches on names without a full scan.

A matching name must contain every literal substring of the pattern. The most selective substring of
up to three characters is used to look up candidates, and only those are checked against the full
pattern. Names are right-padded so that every shorter substring is a prefix of some trigram.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrow_udf,
    col,
    concat,
    count,
    explode,
    left,
    lit,
    min_by,
    rlike,
    xxhash64,
    zeroifnull,
)

from ratebook.functions.names import trigrams
from ratebook.functions.wildcards import extract_required_substrings, wildcard_to_regex
from ratebook.operators.skew import SkewedKeys
from ratebook.sources.scratch import materialize


class TrigramIndex(NamedTuple):
    """An inverted index from trigrams to names.

    `names` maps each `name` to a `name_id`, `postings` lists the IDs for each `trigram`, and
    `counts` stores each trigram's document frequency as `holders`.

    Every name is also indexed under the empty trigram to support patterns with no literal
    characters. IDs are hashes, so indexes over different names can be merged. Names with colliding
    IDs become candidates together but are verified individually.
    """

    names: DataFrame
    postings: DataFrame
    counts: DataFrame

    @classmethod
    def of(cls, names: DataFrame) -> "TrigramIndex":
        """Build an index of the distinct values in the `name` column."""
        distinct_names = names.select("name").dropna().distinct()
        names = materialize(distinct_names.withColumn("name_id", xxhash64("name")))
        name_trigrams = array_append(trigrams(concat("name", lit("  "))), "")
        postings = names.select(explode(name_trigrams).alias("trigram"), "name_id")
        return cls(
            names,
            postings,
            postings.groupBy("trigram").agg(count("*").alias("holders")),
        )

    def matches(self, patterns: DataFrame) -> DataFrame:
        """Return each distinct `pattern` with every `name` containing a case-sensitive match."""
        candidates = materialize(self.candidates(patterns))
        verified = candidates.join(self.names, "name_id").filter(rlike("name", "regex"))
        return verified.select("pattern", "name")

    def candidates(self, patterns: DataFrame) -> DataFrame:
        """Return each `pattern` and its `regex` with the `name_id`s for its rarest substring."""
        substrings = (
            patterns.select("pattern")
            .distinct()
            .select(
                "pattern", _compile_pattern_column(col("pattern")).alias("compiled")
            )
            .select(
                "pattern", "compiled.regex", explode("compiled.pieces").alias("piece")
            )
        )
        prefixes = array_distinct(array(*(left("trigram", lit(n)) for n in (1, 2, 3))))
        trigrams_by_prefix = self.counts.withColumn("piece", explode(prefixes))
        costs = trigrams_by_prefix.groupBy("piece").agg(F.sum("holders").alias("cost"))
        probes = (
            substrings.join(costs, "piece", "left")
            .groupBy("pattern", "regex")
            .agg(min_by("piece", zeroifnull("cost")).alias("piece"))
            .join(trigrams_by_prefix, "piece")
            .select("pattern", "regex", "trigram")
        )
        hits = SkewedKeys(self.postings, ["trigram"]).join(
            self.postings, materialize(probes)
        )
        return hits.select("pattern", "regex", "name_id").distinct()


def _compile_pattern_column(pattern: Column) -> Column:
    @arrow_udf("struct<regex: string, pieces: array<string>>")
    def compile_patterns(patterns: pa.Array) -> pa.Array:
        compiled = [
            (wildcard_to_regex(text), extract_required_substrings(text, 3))
            for text in patterns.tolist()
        ]
        return pa.array(
            compiled, pa.struct({"regex": "string", "pieces": pa.list_(pa.string())})
        )

    return compile_patterns(pattern)
