"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Lines are compared by word-level edit distance (insertions, deletions and substitutions). A
line's variants are generated by deleting or masking up to ``max_edits`` words. Two lines match
if and only if they share a variant whose masked words, plus the deletions from both lines, total
at most ``max_edits``. Each line is therefore compared only with the earliest line for each of its
variants, avoiding pairwise comparisons within a group. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.frames import materialize_for_join, with_global_row_number, materialize
from vigilake.llm.common import (
    document_key,
    select_id_and_text,
    join_documents,
    prefix_scan,
)


def _words(line: Column | str) -> Column:
    return F.array_remove(F.split(line, r"\s"), "")


def _xor(left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right)


def _anchor_hashes(words: Column, max_edits: int) -> Column:
    """Hash a line's segments so that any line within ``max_edits`` shares at least one hash.

    At least one of ``max_edits`` + 1 segments is unedited. The first is a prefix, the last is a
    suffix, and the others shift by at most ``max_edits``. The shorter line sets the segment width.
    """
    hashes = []
    for length_diff in (0, max_edits):
        width = F.floor((F.size(words) - length_diff) / (max_edits + 1)).cast("int")
        starts = [(0, F.lit(1)), (max_edits, -width)] + [
            (segment, F.greatest(segment * width + shift + 1, F.lit(1)))
            for segment in range(1, max_edits)
            for shift in range(-max_edits, max_edits + 1)
        ]
        hashes += [
            F.xxhash64(F.lit(segment), F.slice(words, start, width))
            for segment, start in starts
        ]
    return F.array_distinct(F.array(*hashes))


def _fingerprint_lines(docs: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return the position (``place``), ``digest`` and ``anchors`` of each non-blank line."""
    keyed = select_id_and_text(docs).select(document_key().alias("document"), "text")
    lines = keyed.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    words = F.col("words")
    return (
        lines.where(F.col("content").rlike(r"\S"))
        .select(
            F.struct("document", "line").alias("place"),
            _words("content").alias("words"),
        )
        .select(
            "place",
            F.unhex(F.md5(F.array_join(words, " "))).alias("digest"),
            F.when(F.size(words) >= min_words, _anchor_hashes(words, max_edits)).alias(
                "anchors"
            ),
        )
    )


def _fetch_candidate_lines(docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Fetch the ``words`` of distinct lines that share an anchor, with a ``rank`` by position.

    Other lines cannot have a near duplicate, so their variants need not be generated.
    """
    anchors = distinct_lines.select("place", F.explode("anchors").alias("anchor"))
    shared_anchors = (
        anchors.groupBy("anchor").count().where(F.col("count") > 1).select("anchor")
    )
    positions = anchors.join(
        materialize_for_join(shared_anchors), "anchor", "left_semi"
    )
    lines_by_doc = positions.groupBy("place.document").agg(
        F.collect_set("place.line").alias("lines")
    )
    candidate_docs = join_documents(
        select_id_and_text(docs), lines_by_doc, "inner"
    ).select("document", "lines", F.split("row.text", "\n").alias("contents"))
    lines = candidate_docs.withColumn("line", F.explode("lines")).select(
        F.struct("document", "line").alias("place"),
        _words(F.get("contents", "line")).alias("words"),
    )
    return with_global_row_number(materialize(lines), ["place"], "rank")


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Emit each line's variants as a hashed ``key``, with their ``edits`` and ``deletions``.

    A key is the XOR of one hash per (word, position) pair. Prefix XORs of the line, shifted left
    by each possible number of deletions, give any variant's key in constant time.
    """
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    shifted_hashes = F.transform(
        F.sequence(F.lit(0), F.lit(max_edits)),
        lambda shift: F.transform(
            "hashes", lambda word_hash, i: F.xxhash64(word_hash, i + 1 - shift)
        ),
    )
    prefix_xors = F.transform(
        shifted_hashes, lambda row: F.array_prepend(prefix_scan(row, _xor), 0)
    )
    size, last_edit, deletions, change = map(
        F.col, ("size", "last", "deletions", "change")
    )

    def extend_key(position: Column) -> Column:
        prefix_xor = F.col("totals")[deletions]
        return (
            F.col("key")
            .bitwiseXOR(prefix_xor[position])
            .bitwiseXOR(prefix_xor[last_edit])
        )

    variants = lines.select("rank", hashes.alias("hashes")).select(
        "rank",
        F.size("hashes").alias("size"),
        prefix_xors.alias("totals"),
        F.lit(0).cast("long").alias("key"),
        *[F.lit(0).alias(name) for name in ("last", "edits", "deletions")],
    )
    for n_edits in range(max_edits):
        # A change of n deletes the nth word after the last edit, -n masks it, and 0 stops editing.
        max_offset = F.when(F.col("edits") == n_edits, size - last_edit).otherwise(0)
        position = last_edit + F.abs(change)
        mask_hash = F.when(change < 0, F.xxhash64(position - deletions)).otherwise(0)
        edited_key = extend_key(position - 1).bitwiseXOR(mask_hash)
        variants = variants.withColumn(
            "change", F.explode(F.sequence(-max_offset, max_offset))
        ).withColumns(
            {
                "key": F.when(change == 0, F.col("key")).otherwise(edited_key),
                "last": position,
                "edits": F.col("edits") + (change != 0).cast("int"),
                "deletions": deletions + (change > 0).cast("int"),
            }
        )
    return variants.select("rank", extend_key(size).alias("key"), "edits", "deletions")


def _find_candidate_pairs(lines: DataFrame, max_edits: int) -> DataFrame:
    """Join on variant keys to pair each line's ``rank`` with that of an ``earlier`` candidate."""
    variants = _generate_deletion_variants(lines, max_edits)
    rank = F.col("rank")
    min_ranks = [
        F.min(F.when(F.col("deletions") <= limit, rank))
        for limit in range(max_edits + 1)
    ]
    key_stats = variants.groupBy("key").agg(
        F.array(*min_ranks).alias("earliest"),
        (F.max(rank) > min_ranks[-1]).alias("is_shared"),
    )
    shared_keys = materialize_for_join(key_stats.where("is_shared").drop("is_shared"))
    earlier_rank = F.col("earliest")[max_edits - F.col("edits")].alias("earlier")
    pairs = variants.join(shared_keys, "key").select("rank", earlier_rank)
    return pairs.where(F.col("earlier") < rank).distinct()


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two arrays is at most ``max_edits``.

    Tracks the furthest-reaching point on each diagonal for each edit count (Ukkonen, 1985).
    """
    size = F.size(left)

    def extend_match(start: Column, diagonal: Column) -> Column:
        def is_mismatch(i: Column) -> Column:
            return F.coalesce(F.get(left, i) != F.get(right, i + diagonal), F.lit(True))

        end = F.array_min(F.filter(F.sequence(F.least(start, size), size), is_mismatch))
        return F.when(start.isNotNull(), end)

    def advance_frontier(frontier: Column, _: Column) -> Column:
        def advance_diagonal(position: Column, i: Column) -> Column:
            start = F.greatest(
                position + 1, F.get(frontier, i - 1), F.get(frontier, i + 1) + 1
            )
            return extend_match(start, i - max_edits)

        return F.transform(frontier, advance_diagonal)

    padding = [F.lit(None).cast("int")] * max_edits
    initial_frontier = F.array(*padding, extend_match(F.lit(0), F.lit(0)), *padding)
    frontier = F.aggregate(
        F.array_repeat(F.lit(0), max_edits), initial_frontier, advance_frontier
    )
    return F.coalesce(
        F.get(frontier, F.size(right) - size + max_edits) >= size, F.lit(False)
    )


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    originals = lines.select("place", "words", "rank").toDF(
        "original", "others", "earlier"
    )
    pairs = (
        _find_candidate_pairs(lines, max_edits)
        .join(lines, "rank")
        .join(originals, "earlier")
    )
    # Duplicate input rows give the same line multiple ranks, so exclude self-matches.
    is_other_line = F.col("original") != F.col("place")
    verified = pairs.where(
        is_other_line & within_edit_distance(F.col("words"), F.col("others"), max_edits)
    )
    return verified.groupBy("place").agg(F.min("original").alias("original"))


def _find_duplicates(docs: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return each duplicate line's ``place``, its ``original`` and an ``exact`` match flag."""
    if max_edits < 0 or min_words <= 2 * max_edits:
        raise ValueError("max_edits must be at least 0 and less than half of min_words")
    lines = materialize(_fingerprint_lines(docs, max_edits, min_words))
    duplicate_digests = (
        lines.groupBy("digest").count().where(F.col("count") > 1).select("digest")
    )
    duplicate_lines = lines.join(
        materialize_for_join(duplicate_digests), "digest", "left_semi"
    )
    originals = duplicate_lines.groupBy("digest").agg(F.min("place").alias("original"))
    lines = lines.join(materialize_for_join(originals), "digest", "left")
    is_duplicate = F.coalesce(F.col("place") != F.col("original"), F.lit(False))
    exact_duplicates = lines.where(is_duplicate).select(
        "place", "original", F.lit(True).alias("exact")
    )
    if not max_edits:
        return exact_duplicates
    near_duplicates = _find_near_duplicates(
        _fetch_candidate_lines(docs, lines.where(~is_duplicate)), max_edits
    )
    return exact_duplicates.union(near_duplicates.withColumn("exact", F.lit(False)))


def find_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """List the lines that ``drop_repeated_lines`` removes, each with an earlier line it matches.

    Returns ``doc_id``, ``line`` (0-based), ``original_doc_id``, ``original_line`` and ``exact``.
    """
    return (
        _find_duplicates(docs, max_edits, min_words)
        .distinct()
        .select(
            "place.document.doc_id",
            "place.line",
            F.col("original.document.doc_id").alias("original_doc_id"),
            F.col("original.line").alias("original_line"),
            "exact",
        )
    )


def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_words: int = 8,
    count_col: str = "lines_removed",
) -> DataFrame:
    """Remove lines from ``text`` that duplicate an earlier line in the corpus.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. A line is removed
    if an earlier one has the same words, or if both have at least ``min_words`` words and are
    within ``max_edits`` edits, even if the earlier line is also removed. A line of n words has
    about ``(2n) ** max_edits`` variants, so set ``max_edits`` above 1 only for short lines.

    All rows are kept. The number of removed lines is written to ``count_col``, overwriting any
    existing column of that name. Null texts and blank lines are unchanged; a text may become
    empty. Null ids sort last, and different texts with the same id are ordered by hash. Rows with
    the same id and text count as one document and get the same result. Empty input returns no rows.
    """
    duplicates = _find_duplicates(docs, max_edits, min_words)
    removals = duplicates.groupBy("place.document").agg(
        F.collect_set("place.line").alias("gone")
    )
    has_removals = F.col("gone").isNotNull()
    joined = join_documents(docs, removals, "left").withColumn(
        "lines", F.when(has_removals, F.split("row.text", "\n"))
    )
    retained_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    row = (
        F.col("row")
        .withField(
            "text", F.when(has_removals, deduped_text).otherwise(F.col("row.text"))
        )
        .withField(count_col, F.coalesce(F.array_size("gone"), F.lit(0)).cast("long"))
    )
    return joined.select(row.alias("row")).select("row.*")
