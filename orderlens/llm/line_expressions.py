"""Shingling steps of line deduplication using only Spark built-ins, for executors without Python."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.line_similarity import LineSimilarity
from orderlens.llm.linking import BITMAP_WORDS
from orderlens.llm.staging import stage, stage_with_row_ids
from orderlens.sources.scratch import register_scratch_dependencies

# With this many hashes per bin, about 2% of the lines are left with an empty bin.
_HASHES_PER_BIN = 8
# With this many, about two lines in a billion have an empty bin, and lose only that bin's band.
_AMPLE_HASHES_PER_BIN = 24
# Long lines have more duplicate shingles, so also sample one in this many beyond the minimum.
_SPARE_SHARE = 8
_LINE_KEY_COLUMNS = ["key", "check"]
_NODE_COLUMNS = ["node", "row", "number"]


def signatures(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Stage each distinct line as a ``node`` with its first ``row`` and ``number`` and its ``buckets``.

    Each shingle hash is assigned to a single bin, so it costs one lookup regardless of signature
    length. Short lines are rehashed in further rounds to fill their bins; earlier rounds always
    take precedence (Dahlgaard et al., 2017). The first pass aggregates only a line's lowest hash
    values, which gives the exact minimum of every non-empty bin. A second pass recomputes bands
    with an empty bin from all the line's shingles, so a signature depends only on the shingle set.
    The lines are already partitioned by key, so no shingles are shuffled.
    """
    # "first" is never null. Referencing it makes both sides of the join reuse the same shuffle.
    line = F.when(F.isnotnull("first"), F.col("line")).alias("line")
    distinct_lines = (
        lines.groupBy(*_LINE_KEY_COLUMNS)
        .agg(F.min("place").alias("first"), F.first("line").alias("line"))
        .select(*_LINE_KEY_COLUMNS, line, "first.row", "first.number")
    )
    initial_buckets = _with_buckets(
        _bin_lowest_hashes(distinct_lines, similarity), _LINE_KEY_COLUMNS, similarity
    )
    # Flat columns avoid Parquet's repetition and definition levels for array elements.
    band_columns = {f"band_{n}": F.col("buckets")[n] for n in range(similarity.bands)}
    # Null out the text of lines with a complete signature, so the second pass skips them.
    flagged_lines = (
        distinct_lines.join(initial_buckets.hint("merge"), _LINE_KEY_COLUMNS, "left")
        .withColumns(
            {
                "line": F.expr(f"if(filled = {similarity.bands}, NULL, line)"),
                **band_columns,
            }
        )
        .select("row", "number", "line", *band_columns)
    )
    first_pass = stage_with_row_ids(flagged_lines, "node")
    nodes = first_pass.select(
        *_NODE_COLUMNS, "line", F.array(*band_columns).alias("buckets")
    )
    second_pass = stage(
        _fill_missing_buckets(nodes.filter("line IS NOT NULL"), similarity)
    )
    return register_scratch_dependencies(
        nodes.filter("line IS NULL").drop("line").unionByName(second_pass),
        first_pass,
        second_pass,
    )


def alike(pairs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the pairs whose Jaccard similarity over 64-bit shingle digests meets the threshold.

    ``array_union`` preserves order, so the position of a zero sentinel between the two lines'
    digests gives the size of the first set. The second set is only counted if the first makes up
    a large enough fraction of the union.
    """
    a_is_shorter = "octet_length(line_a) <= octet_length(line_b)"
    digest_columns = (
        _shingle_digests(
            f"if({a_is_shorter}, line_a, line_b)", similarity.shingle
        ).alias("shorter"),
        _shingle_digests(
            f"if({a_is_shorter}, line_b, line_a)", similarity.shingle
        ).alias("longer"),
    )
    union = F.expr("array_union(concat(shorter, array(0L)), longer)")
    shorter_size = F.expr("array_position(united, 0L) - 1")
    union_size = F.size("united") - 1
    intersection_size = shorter_size + F.size(F.array_distinct("longer")) - union_size
    # Generator outputs are evaluated only once, since filters on them are not pushed down.
    return (
        pairs.select("a", "b", F.inline(F.array(F.struct(*digest_columns))))
        .select("a", "b", "longer", F.explode(F.array(union)).alias("united"))
        .filter(
            (shorter_size / union_size >= similarity.threshold)
            & (intersection_size / union_size >= similarity.threshold)
        )
        .select("a", "b")
    )


def bitmaps(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each line's distinct shingle count and a bitmap of those shingles."""
    distinct_digests = F.array_distinct(_shingle_digests("line", similarity.shingle))
    word_map_sql = "array(map_from_entries(collect_list(struct(word, bits))))"
    bitmap_sql = (
        f"transform(sequence(0L, {BITMAP_WORDS - 1}), at -> coalesce(words[at], 0L))"
    )
    return (
        lines.repartition("node")
        .select("node", F.explode(F.array(distinct_digests)).alias("digests"))
        .select("node", F.explode("digests").alias("hash"))
        .groupBy(F.expr(f"pmod(shiftright(hash, 6), {BITMAP_WORDS}) AS word"), "node")
        .agg(
            F.expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits"),
            F.expr("count(*) AS size"),
        )
        .groupBy("node")
        .agg(
            F.expr("sum(size) AS size"),
            # Bind the map to a lambda argument so it is built once, not once per word.
            F.expr(f"transform({word_map_sql}, words -> {bitmap_sql})[0] AS bitmap"),
        )
    )


def _fill_missing_buckets(nodes: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Fill in each node's missing ``buckets`` using all the shingles of its line."""
    repartitioned = nodes.withColumnRenamed("buckets", "settled").repartition("node")
    missing_band_hashes = _bin_all_hashes(repartitioned, similarity).filter(
        "settled[int(band)] IS NULL"
    )
    buckets_sql = ", ".join(
        f"coalesce(settled[{n}], buckets[{n}])" for n in range(similarity.bands)
    )
    recomputed = _with_buckets(
        missing_band_hashes, [*_NODE_COLUMNS, "settled"], similarity
    )
    return recomputed.selectExpr(*_NODE_COLUMNS, f"array({buckets_sql}) AS buckets")


def _shingle_digests(line: str, shingle_size: int) -> Column:
    """Return an array with the digest of every shingle in the SQL expression ``line``."""
    offsets_sql = f"sequence(1, greatest(length(wide) - {4 * shingle_size - 1}, 1), 4)"
    digests_sql = f"transform({offsets_sql}, at -> xxhash64(substring(wide, at, {4 * shingle_size})))"
    # Bind the encoded line to a lambda argument so it is encoded once, not once per shingle.
    return F.expr(
        f"transform(array(encode({line}, 'UTF-32')), wide -> {digests_sql})[0]"
    )


def _encode_utf32(lines: DataFrame, shingle_size: int) -> DataFrame:
    """Add each line's UTF-32 encoding as ``wide`` and its shingle count as ``shingles``.

    UTF-32 is fixed-width, so a shingle is a byte range that costs the same to slice at any offset.
    """
    shingle_count = F.expr(
        f"greatest(shiftright(length(wide), 2) - {shingle_size - 1}, 1)"
    )
    return lines.withColumn("wide", F.encode("line", "UTF-32")).withColumn(
        "shingles", shingle_count
    )


def _explode_digests(encoded_lines: DataFrame, shingle_size: int) -> DataFrame:
    """Explode lines into one row per shingle, with its ``digest``."""
    offsets = encoded_lines.withColumn(
        "offset", F.expr("explode(sequence(1, 4 * shingles, 4))")
    )
    return offsets.withColumn(
        "digest", F.expr(f"xxhash64(substring(wide, offset, {4 * shingle_size}))")
    )


def _bin_lowest_hashes(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Bin the hash values up to a bound that usually keeps enough to fill all of a line's bins.

    Each shingle is sliced and digested once, regardless of the number of hashing rounds.
    """
    min_hashes = _HASHES_PER_BIN * similarity.bins
    hash_count_sql = (
        f"{min_hashes} + greatest(shingles - {min_hashes}, 0) DIV {_SPARE_SHARE}"
    )
    bounded_lines = (
        _encode_utf32(lines, similarity.shingle)
        .withColumn(
            "bound", F.expr(f"(shiftleft({hash_count_sql}, 32) - 1) DIV shingles")
        )
        .withColumn("laps", F.expr("sequence(0, shiftright(bound, 32))"))
    )
    digest_rounds = _explode_digests(bounded_lines, similarity.shingle).withColumn(
        "lap", F.explode("laps")
    )
    return _assign_bins(digest_rounds, similarity).filter("value <= bound")


def _bin_all_hashes(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Bin the hashes of every distinct shingle, using enough rounds to fill all bins."""
    min_hashes = _AMPLE_HASHES_PER_BIN * similarity.bins
    # For a non-outer explode, Spark would infer a non-empty filter that recomputes the digests.
    digest_rounds = (
        lines.withColumn(
            "digests", F.array_distinct(_shingle_digests("line", similarity.shingle))
        )
        .selectExpr(
            "*",
            f"explode_outer(sequence(0, {min_hashes - 1} DIV array_size(digests))) AS lap",
        )
        .withColumn("digest", F.explode_outer("digests"))
    )
    return _assign_bins(digest_rounds, similarity)


def _assign_bins(digest_rounds: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Hash each round (``lap``) and ``digest`` to a bin (``band``, ``slot``) and a ``value``."""
    # The partition id term is a no-op, but it blocks filter pushdown, which would hash twice.
    hashed = digest_rounds.withColumn(
        "hash", F.expr("xxhash64(lap, digest) | (0 & spark_partition_id())")
    )
    return hashed.selectExpr(
        "*",
        f"shiftright((hash & 65535) * {similarity.bands}, 16) AS band",
        f"shiftright((shiftright(hash, 16) & 65535) * {similarity.rows}, 16) AS slot",
        "shiftleft(lap, 32) | shiftrightunsigned(hash, 32) AS value",
    )


def _with_buckets(
    binned_hashes: DataFrame, line: list[str], similarity: LineSimilarity
) -> DataFrame:
    """Compute each line's ``buckets``, null for a band with an empty bin, and the ``filled`` count."""
    bands, rows = similarity.bands, similarity.rows
    # FILTER updates only the matching slot's minimum; a conditional would rewrite all of them.
    min_hash_exprs = [
        f"min(value) FILTER (WHERE slot = {slot})" for slot in range(rows)
    ]
    # The lowest four bits of each MinHash value also go into the line's sketch.
    nibble_exprs = [
        f"shiftleft({min_hash} & 15, {4 * slot})"
        for slot, min_hash in enumerate(min_hash_exprs)
    ]
    bucket_sql = " | ".join(
        [f"shiftleft(xxhash64({', '.join(min_hash_exprs)}), {4 * rows})", *nibble_exprs]
    )
    buckets_sql = ", ".join(
        f"max(bucket) FILTER (WHERE band = {band})" for band in range(bands)
    )
    return (
        binned_hashes.groupBy("band", *line)
        .agg(F.expr(f"{bucket_sql} AS bucket"))
        .groupBy(*line)
        .agg(
            F.expr(f"array({buckets_sql}) AS buckets"),
            F.count("bucket").alias("filled"),
        )
    )
