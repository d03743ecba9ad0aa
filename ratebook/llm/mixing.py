"""Mix sources to target sizes with pivotal rounding, using only built-in Spark functions.

All documents in a source have the same, usually fractional, expected number of copies. Independent
Bernoulli sampling would miss the target by many documents. Instead, undecided documents are paired
and expected words are randomly transferred between them until one is decided. This preserves both
the total and each document's inclusion probability. Small groups are rounded in parallel and each
passes its one undecided document up a reduction tree, so no task ever holds an entire source.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ratebook.llm.columns import let, join_lookup, unique_column_name
from ratebook.operators.skew import OrderedGroups, running_sum
from ratebook.sources.scratch import Scratch, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float,
    max_copies: int,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Compute how many copies of each document to sample so every source meets its word target.

    `weights` must be positive. Pass a mapping by source, which excludes unlisted sources, or a
    sequence that is cycled over the sources in code point order, nulls last. A budget of
    `total_share` times the total word count is split by weight. Each source is capped at
    `max_copies` times its own word count, and the excess is redistributed to the others.

    Returns, per row: `doc_id`, `source`, `size` in words, `source_size`, the source's `target`,
    `copies`, the words `taken` and a `digest` of id, source and text. Each source is within half a
    document of its target. The result depends on `seed` but not on partitioning. Texts are never
    truncated, and texts without words are never sampled. Each duplicate row gets its own random
    draw. Ids may be null, other columns are ignored, and empty input gives an empty plan.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if min(weight_values, default=0) <= 0 or fan_in < 2:
        raise ValueError(
            "weights must be positive, and a group must hold at least two documents"
        )
    word_count = zeroifnull(regexp_count("text", lit(_WORD_PATTERN))).cast("long")
    with Scratch(docs.sparkSession) as scratch:
        sampling_units = scratch.keep(
            docs.groupBy(
                "doc_id",
                "source",
                _digest(seed).alias("digest"),
                word_count.alias("size"),
            )
            .count()
            .withColumn("repeat", explode(sequence(lit(1), "count")))
            .withColumn(
                "draw", expr("if(repeat = 1, digest, xxhash64(digest, repeat))")
            )
        )
        sources = _compute_source_weights(sampling_units, weights, scratch)
        sources = sources.withColumn(
            "target", _compute_target_words(sources, total_share, max_copies)
        )
        sampling_units, lookup_col = join_lookup(
            sampling_units, sources, source=col("source")
        )
        undecided = sampling_units.selectExpr(
            "draw",
            "doc_id",
            "source",
            "size",
            "digest",
            f"{lookup_col}.source_size AS source_size",
            f"{lookup_col}.target AS target",
            f"ceil({lookup_col}.units / {fan_in}) AS groups",
        ).selectExpr(
            "*",
            "size * (coalesce(try_divide(target, source_size), 0) % 1) AS share",
            "pmod(draw, groups) AS group",
        )
        decided = []
        for level in count():
            allocated = materialize(_allocate_extra_copies(undecided, level))
            decided.append(allocated.filter("extra IS NOT NULL"))
            undecided = allocated.filter("extra IS NULL").drop("extra")
            if undecided.isEmpty():
                break
            parent = {
                "group": f"group DIV {fan_in}",
                "groups": f"ceil(groups / {fan_in})",
            }
            undecided = undecided.withColumns(
                {name: expr(sql) for name, sql in parent.items()}
            )
    return (
        reduce(DataFrame.unionByName, decided)
        .withColumn(
            "copies", expr("if(size = 0, 0, floor(target / source_size) + extra)")
        )
        .withColumn("taken", col("copies") * col("size"))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            "taken",
            "digest",
        )
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    total_share: float,
    max_copies: int,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as `plan_mix` specifies."""
    plan = plan_mix(docs, weights, total_share, max_copies, seed)
    # Copy counts of duplicate rows differ by at most one; `extras` rows get the additional copy.
    copy_counts = materialize(
        plan.groupBy("doc_id", "digest")
        .agg(expr("min(copies) AS copies"), expr("sum(copies) % count(*) AS extras"))
        .filter("copies + extras > 0")
    )
    # The plan grows with the corpus, so never broadcast it. A hash join avoids sorting the texts.
    join_keys = {"doc_id": col("doc_id"), "digest": _digest(seed)}
    docs, plan_col = join_lookup(docs, copy_counts.hint("shuffle_hash"), **join_keys)
    if not copy_counts.filter("extras > 0").isEmpty():
        has_extras = col(plan_col)["extras"] > 0
        docs = docs.filter(~has_extras).union(
            _with_extra_copies(docs.filter(has_extras), plan_col)
        )
    copy_col = unique_column_name(docs)
    copies = explode(array_repeat(lit(0), col(plan_col)["copies"].cast("int")))
    return docs.withColumn(copy_col, copies).drop(plan_col, copy_col)


def _with_extra_copies(duplicates: DataFrame, plan_col: str) -> DataFrame:
    """Increment `copies` in `plan_col` for the first `extras` rows of each set of duplicates."""
    digest_col, row_id_col, rank_col = (
        unique_column_name(duplicates, name) for name in ("_digest", "_row", "_number")
    )
    duplicates = materialize(
        duplicates.withColumns(
            {
                digest_col: col(plan_col)["digest"],
                row_id_col: monotonically_increasing_id(),
            }
        )
    )
    packed = duplicates.select(digest_col, row_id_col, struct("*").alias(plan_col))
    groups = OrderedGroups(packed, [digest_col], [row_id_col], col(row_id_col))
    ranked = groups.with_columns(packed, **{rank_col: running_sum(lit(1))})
    copies = expr(f"{plan_col}.copies + int({rank_col} <= {plan_col}.extras)")
    return (
        ranked.select(f"{plan_col}.*", rank_col)
        .withColumn(plan_col, col(plan_col).withField("copies", copies))
        .drop(digest_col, row_id_col, rank_col)
    )


def _digest(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", isnull("source"), "source", "text")


def _compute_source_weights(
    sampling_units: DataFrame, weights: Weights, scratch: Scratch
) -> DataFrame:
    sources = sampling_units.groupBy("source").agg(
        expr("sum(size) AS source_size"), F.count("*").alias("units")
    )
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        )
        return scratch.keep(sources.withColumn("weight", coalesce(*cases, lit(0.0))))
    # Sources can have high cardinality (e.g. one per website), so number them per range partition.
    # Only the row counts, one per shuffle partition, go through a single task.
    order = col("source").asc_nulls_last()
    partitioned = sources.repartitionByRange(order).withColumn(
        "range", spark_partition_id()
    )
    partitioned = scratch.keep(partitioned)
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = (
        partitioned.groupBy("range").count().select("range", offset.alias("earlier"))
    )
    index = (
        col("earlier")
        + row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    weight = lit([float(weight) for weight in weights])[
        (index % len(weights)).cast("int")
    ]
    return scratch.keep(partitioned.join(offsets, "range").withColumn("weight", weight))


def _compute_target_words(
    sources: DataFrame, total_share: float, max_copies: int
) -> Column:
    """Compute word targets by raising the words per unit weight until no new source is capped."""
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    rate = 0.0
    while True:
        is_capped = cap <= rate * weight
        remaining = total_share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        [next_rate] = sources.select(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if next_rate is None or next_rate <= rate:
            return least(cap, rate * weight)
        rate = next_rate


def _allocate_extra_copies(undecided: DataFrame, level: int) -> DataFrame:
    """Assign 0 or 1 `extra` copies to all but one document in each group.

    `share` is the expected number of words from the extra copy. Once a source is down to a single
    group, the remaining document is rounded to the nearer of 0 and 1.
    """
    group_keys = ["source", "source_size", "target", "groups", "group"]
    member = struct("draw", "doc_id", "size", "digest", "share")
    members = col("members")

    def word_count(i: Column) -> Column:
        return members[i]["size"]

    def make_state(pivot: Column, share: Column, selected: Column) -> Column:
        return struct(
            pivot.alias("open"), share.alias("share"), selected.alias("winners")
        )

    def round_pair(acc: Column, i: Column) -> Column:
        total = acc.share + members[i].share
        lower = greatest(total - word_count(i), lit(0.0))
        upper = least(total, word_count(acc.open))
        uniform = (
            shiftrightunsigned(xxhash64(members[i].draw, lit(level)), 11) / 2.0**53
        )

        def transfer(receiver: Column, donor: Column) -> Column:
            receiver_selected = make_state(
                donor,
                total - word_count(receiver),
                concat(acc.winners, array(receiver)),
            )
            donor_rejected = make_state(receiver, total, acc.winners)
            return when(total >= word_count(receiver), receiver_selected).otherwise(
                donor_rejected
            )

        pivot_receives = uniform * (upper - lower) < acc.share - lower
        return when(pivot_receives, transfer(acc.open, i)).otherwise(
            transfer(i, acc.open)
        )

    def finalize(state: Column) -> Column:
        rounded = when(col("groups") == 1, 2 * state.share > word_count(state.open))

        def assign_extra(doc: Column, i: Column) -> Column:
            is_selected = when(i == state.open, rounded).otherwise(
                array_contains(state.winners, i)
            )
            return doc.withField("share", state.share).withField(
                "extra", is_selected.cast("int")
            )

        return transform(members, assign_extra)

    tail_indices = F.slice(sequence(lit(0), size(members) - 1), 2, size(members))
    initial_state = make_state(lit(0), members[0].share, array().cast("array<int>"))
    return (
        undecided.groupBy(group_keys)
        .agg(sort_array(collect_list(member)).alias("members"))
        .select(
            *group_keys,
            inline(let(aggregate(tail_indices, initial_state, round_pair), finalize)),
        )
    )
