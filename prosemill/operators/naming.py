"""Resolve file name collisions in a flat folder, and trace renamed files to their originals.

The names ``a.pdf``, ``a_1.pdf``, ``a_2.pdf``, ... have suffixes 0, 1, 2, ... under one name key
(stem and extension). The n-th file called ``a.pdf`` gets the key's n-th free suffix. Keys can be
heavily skewed (``download.pdf`` can be a third of a scrape), so a key's files and suffixes are never
collected in one partition: files are ranked in slices, and suffixes are allocated in blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    element_at,
    explode,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from prosemill.functions import paths
from prosemill.functions.numbers import floor_div
from prosemill.functions.text import count_occurrences
from prosemill.operators.execution import get_target_parallelism
from prosemill.operators.joins import salted_left_join
from prosemill.operators.ordering import with_rank
from prosemill.sources.folder_scan import with_content
from prosemill.sources.scratch import checkpoint

_NAME_KEY_COLUMNS = ["stem", "extension"]
_SUFFIX_BLOCK_SIZE = 16_384


def with_name_parts(files: DataFrame) -> DataFrame:
    """Add ``file_name``, ``stem`` and ``extension`` to rows with a ``path``."""
    file_name = col("file_name")
    named_files = files.withColumn("file_name", paths.file_name(col("path")))
    return named_files.withColumns(
        {"stem": paths.stem(file_name), "extension": paths.extension(file_name)}
    )


def assign_unique_names(
    incoming: DataFrame, existing: DataFrame, block_size: int = _SUFFIX_BLOCK_SIZE
) -> DataFrame:
    """Return ``path``, ``file_name`` and a new, unique ``dest_name`` for each incoming path.

    When files share a name, the first by path keeps it, unless it is already used in ``existing``.
    The others get increasing suffixes, skipping existing names and all original incoming names.
    """
    incoming = incoming.select("path")
    ranked = with_rank(
        with_name_parts(incoming), order=["path"], group=_NAME_KEY_COLUMNS
    )
    free_suffixes = _find_free_suffixes(
        _build_suffix_claims(incoming, existing), block_size
    )
    suffix = when(col("number") > 0, concat(lit("_"), "number")).otherwise("")
    return ranked.join(free_suffixes, [*_NAME_KEY_COLUMNS, "rank"]).select(
        "path", "file_name", concat("stem", suffix, "extension").alias("dest_name")
    )


def _build_suffix_claims(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return, per name key, a row for each taken suffix and a null-suffix row per incoming file."""
    all_files = incoming.select("path", lit(None).cast("bigint").alias("number")).union(
        existing.select("path", lit(0))
    )
    stem = col("stem")
    own_claim = struct(stem, "number")
    parent_claim = struct(
        paths.strip_copy_number(stem).alias("stem"),
        paths.copy_number(stem).alias("number"),
    )
    claims = with_name_parts(all_files).select(
        "extension", posexplode(array(own_claim, parent_claim)).alias("index", "claim")
    )
    is_claim = (col("index") == 0) | col("claim.number").isNotNull()
    return claims.filter(is_claim).select("claim.*", "extension")


def _find_free_suffixes(claims: DataFrame, block_size: int) -> DataFrame:
    """Return each name key's lowest free suffixes with their ``rank``, enough for all its files."""
    block_id = floor_div(coalesce("number", lit(0)), block_size).alias("block")
    blocks = checkpoint(
        claims.groupBy(*_NAME_KEY_COLUMNS, block_id).agg(
            collect_set("number").alias("taken"),
            count_if(col("number").isNull()).alias("files"),
        )
    )
    required_blocks = (
        _select_required_blocks(blocks, block_size)
        .repartition(
            get_target_parallelism(claims.sparkSession), *_NAME_KEY_COLUMNS, "block"
        )
        .join(
            blocks.select(*_NAME_KEY_COLUMNS, "block", "taken"),
            [*_NAME_KEY_COLUMNS, "block"],
            "left",
        )
    )

    block_start = col("block") * block_size
    suffixes = sequence(
        block_start, least(block_start + block_size - 1, "highest_number")
    )
    free_suffixes = array_except(suffixes, coalesce("taken", array()))
    exploded = required_blocks.select(
        "*", posexplode(free_suffixes).alias("index", "number")
    )
    return exploded.select(
        *_NAME_KEY_COLUMNS, (col("first_rank") + col("index")).alias("rank"), "number"
    )


def _select_required_blocks(blocks: DataFrame, block_size: int) -> DataFrame:
    """Return the blocks that each name key needs, with the rank of each block's first free suffix.

    This is the only step partitioned by name key alone, and it reads just two counts per claimed
    block.
    """
    # All files of a name key are counted in block 0, so the running sum equals the overall total.
    window = Window.partitionBy(*_NAME_KEY_COLUMNS).orderBy("block")
    file_count = F.sum("files").over(window)
    cumulative_taken = F.sum("taken_here").over(window)
    claimed_blocks = (
        blocks.withColumn("taken_here", size("taken"))
        .select(
            *_NAME_KEY_COLUMNS,
            col("block").alias("claimed_block"),
            lead("block").over(window).alias("next_claimed_block"),
            (cumulative_taken - col("taken_here")).alias("taken_before"),
            cumulative_taken.alias("taken_through"),
            file_count.alias("files"),
            (file_count + cumulative_taken - 1).alias("highest_number"),
        )
        .filter(col("claimed_block") * block_size - col("taken_before") < col("files"))
    )

    # Expand each claimed block to include as many of the unclaimed blocks after it as are needed.
    last_block = least(
        col("next_claimed_block") - 1, floor_div(col("highest_number"), block_size)
    )
    is_claimed = col("block") == col("claimed_block")
    num_skipped = when(is_claimed, col("taken_before")).otherwise(col("taken_through"))
    first_rank = (col("block") * block_size - num_skipped).alias("first_rank")
    required_blocks = claimed_blocks.withColumn(
        "block", explode(sequence("claimed_block", last_block))
    )
    return required_blocks.select(
        *_NAME_KEY_COLUMNS, "block", "highest_number", first_rank
    )


def _ancestor_names(name: Column) -> Column:
    """Return the name, followed by each name obtained by stripping one more numeric suffix."""

    def append_parent(chain: Column, _: Column) -> Column:
        last = element_at(chain, -1)
        parent = concat(
            paths.strip_copy_number(paths.stem(last)), paths.extension(last)
        )
        return array_union(chain, array(parent))

    steps = array_repeat(lit(0), count_occurrences(name, "_").cast("int"))
    return aggregate(steps, array(name).cast("array<string>"), append_parent)


def trace_rename_lineage(files: DataFrame) -> DataFrame:
    """Trace each file's numeric suffixes back to the file whose name it first collided with.

    All candidate ancestors can be derived from the name, so a single join handles chains of any
    length. Files are compared by digest, so their content is never shuffled.
    """
    digests = with_content(files).select(
        col("path").alias("ancestor"),
        lit(True).alias("exists"),
        sha2("content", 256).alias("digest"),
    )
    path = col("path")
    links = files.select(
        "path", posexplode(_ancestor_names(paths.file_name(path))).alias("hops", "name")
    ).select(
        "path", "hops", concat(paths.directory_prefix(path), "name").alias("ancestor")
    )
    # collect_list is safe here: the number of links is bounded by the file name's length.
    link = struct("hops", "exists", "ancestor", "digest")
    chains = (
        salted_left_join(links, digests, key="ancestor", row_id="path")
        .groupBy("path")
        .agg(sort_array(collect_list(when(col("exists"), link))).alias("chain"))
    )
    # Stop at the first missing ancestor: after a gap, the hop count exceeds the array index.
    contiguous_chain = F.filter("chain", lambda entry, index: entry["hops"] == index)
    return chains.withColumn("root", element_at(contiguous_chain, -1)).select(
        "path",
        col("root.ancestor").alias("root_path"),
        "root.hops",
        (col("root.digest") == col("chain")[0]["digest"]).alias("same_bytes"),
    )
