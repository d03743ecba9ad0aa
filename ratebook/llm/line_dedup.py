"""Line-level deduplication: remove blocks of lines that also appear in an earlier document.

Documents are reduced to line hashes. Each shared line, or short run of lines if a single line is
below the size threshold, yields one candidate source: the first document that contains it. Each
document selects the sources of its rarest lines first and adds more only for lines that are still
uncovered. Frequency thus decides which sources are used, but never whether a duplicate is removed.

Each pair is then aligned with patience diff, and the common blocks are removed from the later
document. Only the spans around shared lines are aligned, so the cost scales with the amount of
duplicated text, regardless of document length or the number of sources.
"""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ratebook.llm.columns import let, join_lookup
from ratebook.operators.skew import SkewedKeys
from ratebook.sources.scratch import Scratch, materialize

# Ids may not be unique, so documents are keyed by id and text hash.
_DOCUMENT_KEY = ["doc_id", "digest"]
# Shared lines separated by at most this many lines in both documents are aligned as one span.
_MAX_GAP_LINES = 8
# Row weight for skew handling: a span holds runs and line hashes, so it is as large as many rows.
_SPAN_ROW_WEIGHT = 100


def dedup_lines(docs: DataFrame, min_block_chars: int = 40) -> DataFrame:
    """Remove duplicate blocks from `text` and list their 0-based line numbers in `removed_lines`.

    Lines are split on line feeds and trimmed before comparison. A block of consecutive lines, or a
    whole text, is removed if it has at least `min_block_chars` characters and appears in any
    earlier document, regardless of position or frequency. Blank lines around a block are kept.

    Documents are ordered by id, and the first one that contains a line always keeps it. Duplicate
    rows count as one document and get the same result. Rows with a null id or a null or empty text
    are unchanged, texts are never truncated, and empty input gives empty output. An existing
    `removed_lines` column is overwritten; all others pass through, even if derived from the text.
    """
    text, digest = col("text"), xxhash64("text")
    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r")))
    with Scratch(docs.sparkSession) as scratch:
        hashed_docs = scratch.keep(
            docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
            .select(
                col("doc_id").cast("long"),
                digest.alias("digest"),
                trimmed.alias("lines"),
            )
            .selectExpr(
                *_DOCUMENT_KEY,
                "transform(lines, line -> xxhash64(line)) AS hashes",
                "transform(lines, line -> length(line)) AS sizes",
            )
            .distinct()
        )
        spans = scratch.keep(
            _find_shared_runs(hashed_docs, min_block_chars, scratch)
            .groupBy(_DOCUMENT_KEY)
            .agg(collect_list(struct(*SharedRun._fields)).alias("runs"))
            .select(*_DOCUMENT_KEY, explode(_stretches(col("runs"))).alias("runs"))
        )
        removals = materialize(
            _with_line_hashes(spans, hashed_docs)
            .select(
                *_DOCUMENT_KEY,
                explode(_find_aligned_lines(min_block_chars)).alias("line"),
            )
            .groupBy(_DOCUMENT_KEY)
            .agg(sort_array(collect_set("line")).alias("lines"))
        )
    # Removals grow with the corpus, so never broadcast them. A hash join avoids sorting the texts.
    removals = removals.hint("shuffle_hash")
    docs, lookup_col = join_lookup(docs, removals, doc_id=col("doc_id"), digest=digest)
    removed_lines = col(lookup_col)["lines"]
    output_columns = {
        "text": when(removed_lines.isNull(), text).otherwise(
            _remove_lines(text, removed_lines)
        ),
        "removed_lines": coalesce(removed_lines, array()),
    }
    return docs.withColumns(output_columns).drop(lookup_col)


class SharedRun(NamedTuple):
    """A run of `lines` lines at `start`, with its frequency and the location it first appeared."""

    occurrences: int
    source_id: int
    source_digest: int
    start: int
    source_start: int
    lines: int


def group_runs_by_source(runs: Sequence[SharedRun]) -> list[list[SharedRun]]:
    """Select the rarest runs that cover the shared lines and group them by source and proximity."""
    selected, covered = [], set()
    for run in sorted(runs, key=lambda run: (run.occurrences, -run.lines, run)):
        if not covered.issuperset(lines := range(run.start, run.start + run.lines)):
            selected.append(run)
            covered.update(lines)

    def is_same_span(prev: SharedRun, run: SharedRun) -> bool:
        distance = max(
            run.start - prev.start, abs(run.source_start - prev.source_start)
        )
        return prev[1:3] == run[1:3] and distance <= prev.lines + _MAX_GAP_LINES

    spans = []
    for run in sorted(selected, key=lambda run: run[1:]):
        if spans and is_same_span(spans[-1][-1], run):
            spans[-1].append(run)
        else:
            spans.append([run])
    return spans


def find_common_blocks(earlier: Sequence, later: Sequence) -> list[list[int]]:
    """Return the indices in `later` of each contiguous block of lines matched by patience diff."""
    # Within a block, both line indices have a constant offset from the match index.
    blocks = defaultdict(list)
    for match_index, (earlier_line, line) in enumerate(
        patience_matches(earlier, later)
    ):
        blocks[earlier_line - match_index, line - match_index].append(line)
    return list(blocks.values())


def patience_matches(earlier: Sequence, later: Sequence) -> list[tuple[int, int]]:
    """Return the index pairs of the lines matched by patience diff, ascending in both sequences.

    The longest common subsequence of the lines that are unique on both sides splits each gap into
    smaller gaps. Equal lines adjacent to these anchors are matched first. The sequence boundaries
    are not anchors: matching from them would separate lines from the block they belong to.
    """
    matches = []
    gaps = [(0, len(earlier), 0, len(later))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while 0 < a < a_end and b < b_end and earlier[a] == later[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while (
            a < a_end < len(earlier)
            and b < b_end
            and earlier[a_end - 1] == later[b_end - 1]
        ):
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a < a_end and b < b_end:
            anchors = [
                (a + i, b + j) for i, j in _anchors(earlier[a:a_end], later[b:b_end])
            ]
            matches += anchors
            boundaries = [(a - 1, b - 1), *anchors, (a_end, b_end)] if anchors else []
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in pairwise(boundaries)]
    return sorted(matches)


def _anchors(earlier: Sequence, later: Sequence) -> list[tuple[int, int]]:
    """Find anchors by patience sorting unique common lines, falling back to first occurrences."""
    counts = Counter([*earlier, *later])
    first_index = [
        {line: n for n, line in reversed(list(enumerate(side)))}
        for side in (earlier, later)
    ]
    common = first_index[0].keys() & first_index[1].keys()
    lines = [line for line in common if counts[line] == 2] or common
    pile_tops, chains = [], []
    for i, j in sorted((first_index[0][line], first_index[1][line]) for line in lines):
        pile = bisect_left(pile_tops, j)
        pile_tops[pile : pile + 1] = [j]
        chains[pile : pile + 1] = [((i, j), chains[pile - 1] if pile else None)]
    anchors = []
    chain = chains[-1] if chains else None
    while chain:
        anchor, chain = chain
        anchors.append(anchor)
    return anchors[::-1]


def _find_shared_runs(
    hashed_docs: DataFrame, min_block_chars: int, scratch: Scratch
) -> DataFrame:
    """Return one row per document and `SharedRun` that also appears in an earlier document."""
    runs = scratch.keep(
        hashed_docs.select(*_DOCUMENT_KEY, inline(_hash_covering_runs(min_block_chars)))
    )
    location = (
        "struct(doc_id AS source_id, digest AS source_digest, start AS source_start)"
    )
    sources = scratch.keep(
        runs.groupBy("hash")
        .agg(expr(f"min({location}) AS first"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
        .select("hash", "occurrences", "first.*")
    )
    shared_runs = SkewedKeys(runs, ["hash"]).join(runs, sources.hint("shuffle_hash"))
    return shared_runs.filter("source_id < doc_id")


def _stretches(runs: Column) -> Column:
    fields = dict.fromkeys(SharedRun._fields, pa.int64())

    @arrow_udf(f"array<array<struct<{', '.join(f'{name} long' for name in fields)}>>>")
    def group_runs(batch: pa.Array) -> pa.Array:
        spans = [
            group_runs_by_source([SharedRun(**run) for run in row.as_py()])
            for row in batch
        ]
        return pa.array(spans, pa.list_(pa.list_(pa.struct(fields))))

    return group_runs(runs)


def _with_line_hashes(spans: DataFrame, hashed_docs: DataFrame) -> DataFrame:
    """Add the line hashes that each span covers in the source and in the document."""

    def slice_expr(array_col: str, start_field: str) -> str:
        start = f"array_min(runs.{start_field})"
        end = f"array_max(transform(runs, run -> run.{start_field} + run.lines))"
        return f"slice({array_col}, {start} + 1, {end} - {start})"

    source_key = ["source_id", "source_digest"]
    spans = spans.selectExpr("*", *(f"runs[0].{name} AS {name}" for name in source_key))
    sources = hashed_docs.select(*_DOCUMENT_KEY, "hashes").toDF(*source_key, "hashes")
    return (
        SkewedKeys(spans, source_key, row_weight=_SPAN_ROW_WEIGHT)
        .join(spans, sources.hint("merge"))
        .selectExpr(
            *_DOCUMENT_KEY, "runs", f"{slice_expr('hashes', 'source_start')} AS earlier"
        )
        .join(hashed_docs.hint("merge"), _DOCUMENT_KEY)
        .selectExpr(
            *_DOCUMENT_KEY,
            "runs",
            "earlier",
            f"{slice_expr('hashes', 'start')} AS later",
            f"{slice_expr('sizes', 'start')} AS sizes",
        )
    )


def _find_aligned_lines(min_block_chars: int) -> Column:
    """Return the line numbers in a span's aligned blocks of at least `min_block_chars` characters.

    A single alignment preserves line order on both sides, so it misses reordered blocks. Any
    shared run that is not fully matched is therefore realigned on its own.
    """

    def iter_block_lines(
        earlier: list[int], later: list[int], sizes: list[int]
    ) -> Iterator[int]:
        for block in find_common_blocks(earlier, later):
            nonblank = [line for line in block if sizes[line]]
            if nonblank and sum(sizes[line] for line in nonblank) >= min_block_chars:
                yield from (
                    block
                    if len(block) == len(later)
                    else range(nonblank[0], nonblank[-1] + 1)
                )

    def align_span(
        runs: list[dict], earlier: list, later: list, sizes: list
    ) -> list[int]:
        start, source_start = (
            min(run[key] for run in runs) for key in ("start", "source_start")
        )
        aligned = set(iter_block_lines(earlier, later, sizes))
        for run in (SharedRun(**run) for run in runs):
            a, b, n = run.source_start - source_start, run.start - start, run.lines
            if not aligned.issuperset(range(b, b + n)):
                realigned = iter_block_lines(
                    earlier[a : a + n], later[b : b + n], sizes[b : b + n]
                )
                aligned.update(b + line for line in realigned)
        return [start + line for line in aligned]

    @arrow_udf("array<int>")
    def align(
        runs: pa.Array, earlier: pa.Array, later: pa.Array, sizes: pa.Array
    ) -> pa.Array:
        rows = (
            [value.as_py() for value in row] for row in zip(runs, earlier, later, sizes)
        )
        return pa.array([align_span(*row) for row in rows], pa.list_(pa.int32()))

    return align("runs", "earlier", "later", "sizes")


def _hash_covering_runs(min_block_chars: int) -> Column:
    """Return a document's covering runs, each with a `hash` of its line hashes."""
    fields = {"hash": pa.int64(), "start": pa.int64(), "lines": pa.int64()}

    def iter_hashed_runs(hashes: Sequence[int], sizes: list[int]) -> Iterator[tuple]:
        for first, last in _find_covering_runs(sizes, min_block_chars):
            line_hashes = hashes[first : last + 1]
            yield xxhash.xxh3_64_intdigest(line_hashes) - 2**63, first, len(line_hashes)

    @arrow_udf("array<struct<hash long, start long, lines long>>")
    def hash_runs(hashes: pa.Array, sizes: pa.Array) -> pa.Array:
        rows = (
            [lines.values.to_numpy() for lines in row] for row in zip(hashes, sizes)
        )
        runs = [
            list(iter_hashed_runs(lines, lengths.tolist())) for lines, lengths in rows
        ]
        return pa.array(runs, pa.list_(pa.struct(fields)))

    return hash_runs("hashes", "sizes")


def _find_covering_runs(sizes: list[int], min_chars: int) -> set[tuple[int, int]]:
    """Return (first, last) line ranges of at least `min_chars` that cover any block of that size.

    These are the single lines that meet the threshold, plus the shortest multi-line runs that start
    or end at each line. A line too close to both ends of a block for either is covered by the run
    from the block's first line. Only the whole-text run can start or end with blank lines.
    """
    nonblank = [line for line, size in enumerate(sizes) if size]
    prefix_sums = [0, *accumulate(sizes[line] for line in nonblank)]
    runs = {(line, line) for line in nonblank if sizes[line] >= min_chars}
    if nonblank and prefix_sums[-1] >= min_chars:
        runs.add((0, len(sizes) - 1))
    for i, line in enumerate(nonblank):
        end = max(bisect_left(prefix_sums, prefix_sums[i] + min_chars) - 1, i + 1)
        if end < len(nonblank):
            runs.add((line, nonblank[end]))
        start = min(
            bisect_right(prefix_sums, prefix_sums[i + 1] - min_chars) - 1, i - 1
        )
        if start >= 0:
            runs.add((nonblank[start], line))
    return runs


def _remove_lines(text: Column, removed_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), removed_lines
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(split(text, "\n"), join_remaining_lines)
