"""Mix sources to target weights by sampling fixed-size blocks of words.

Each source's documents are shuffled with the seed and concatenated once per allowed epoch, and the resulting stream
is split into blocks. Block quotas are allocated per shard and source, then filled by seeded sampling. A source
exhausts one epoch before starting the next. Texts are only scanned, never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, struct, xxhash64

from storymart.functions.sql import exprs, string_literal
from storymart.llm.apportionment import compute_capped_targets, allocate_shard_quotas
from storymart.llm.texts import SPACE, WORD
from storymart.operators.joins import join_null_safe, prepare_lookup_table
from storymart.operators.ranking import (
    require_positive,
    with_group_position,
    with_running_total,
)
from storymart.runtime import materialize, materialize_with_metrics

# The key type matches the type read back from Parquet. Otherwise a join would cast it and shuffle the texts again.
MIX_KEY = """
    CAST(struct(doc_id, xxhash64(source IS NULL, source, text)) AS struct<doc_id: bigint, content_hash: bigint>)
    AS row_key"""

DEFAULT_BLOCK_WORDS = 2048

# Sample blocks in contiguous runs, so that few documents are split between a sampled and an unsampled block.
BLOCKS_PER_RUN = 32

# A prime larger than any run count, so using it as a modular stride visits every run in an epoch exactly once.
STRIDE = (1 << 61) - 1


@dataclass(frozen=True)
class Mix:
    """The sampling plan for a source mix, created by `mix_sources`."""

    docs: DataFrame
    block_words: int
    sources: DataFrame  # source, weight, source_size, target
    quotas: DataFrame  # shard, source, quota, first_seat
    layout: DataFrame  # row_key, source, size, start: each row's word offset within an epoch of its source
    pieces: DataFrame  # the columns above plus shard, block, epoch, first_word, n_words: the word ranges in each block

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled) and `source` per input row."""
        join_keys = ["row_key", "start"]
        sampled_words = self.pieces.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        df = self.layout.join(sampled_words, join_keys, "left")
        return df.selectExpr(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with the input columns, with one row for each time a document is sampled.

        For a partially sampled document, `text` holds only the sampled passage, with inner whitespace preserved.
        """
        passage = expr(
            "block - row_number() OVER (PARTITION BY row_key, start ORDER BY epoch, block) AS passage"
        )
        passages = (
            self.pieces.select("*", passage)
            .groupBy("row_key", "start", "size", "epoch", "passage")
            .agg(
                *exprs(
                    "int(min(first_word)) AS first_word", "int(sum(n_words)) AS n_words"
                )
            )
        )
        docs = self.docs.select(
            *exprs(MIX_KEY), struct("*").alias("row")
        ).dropDuplicates(["row_key"])
        words_sql = (
            f"regexp_extract_all(row.text, {string_literal(f'{WORD}{SPACE}*')}, 0)"
        )
        text = expr(
            f"if(n_words = size, row.text, array_join(slice({words_sql}, first_word + 1, n_words), ''))"
        )
        return (
            docs.join(passages, "row_key")
            .select(col("row").withField("text", text).alias("row"))
            .select("row.*")
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign a `weight` to each `source` by repeating `cycle` over the sources in code point order, nulls last."""
    ranked_sources = with_group_position(
        docs.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    weight = lit([float(weight) for weight in cycle])[
        ((col("position") - 1) % len(cycle)).cast("int")
    ]
    return ranked_sources.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int | None = None,
    blocks_per_shard: int = 1024,
    seed: int = 42,
) -> Mix:
    """Build a weighted mix of `docs` (`doc_id`, `text`, `source`) according to `weights` (`source`, `weight`).

    The mix has `budget` times the corpus word count, and no word is sampled more than `max_epochs` times. Each
    source ends up within about one block of its target. The default block size is 2,048 words, reduced if that is
    too coarse for the smallest target. A target still smaller than one block gets a partial block; all other
    blocks are full. The result is deterministic for given rows and seed, regardless of row order or file layout.

    A null source is treated as a regular source. Sources without a positive weight contribute nothing, nor do null,
    empty or blank texts. Duplicate rows are separate documents, ids may be null, other columns pass through
    unchanged, and empty input produces an empty mix.
    """
    require_positive(max_epochs=max_epochs, blocks_per_shard=blocks_per_shard)
    if budget < 0 or (block_words is not None and block_words < 1):
        raise ValueError(
            "The budget cannot be negative, and a block needs at least one word"
        )
    size = f"bigint(nvl(regexp_count(text, {string_literal(WORD)}), 0)) AS size"
    df, metrics = materialize_with_metrics(
        docs.selectExpr(MIX_KEY, "source", size), as_table=True, n_words="sum(size)"
    )

    source_sizes = df.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(expr("double(max(weight)) AS weight"))
    sources = join_null_safe(source_sizes, weights, ["source"], "left").selectExpr(
        "source",
        "greatest(weight, 0) AS weight",
        "source_size",
        f"source_size * {max_epochs} AS capacity",
    )
    sources, target_metrics = prepare_lookup_table(
        compute_capped_targets(
            materialize(sources), budget * (metrics["n_words"] or 0)
        ),
        total="bigint(round(sum(CAST(target AS DECIMAL(38, 6)))))",
        smallest="min(nullif(target, 0))",
    )
    total_words = target_metrics["total"] or 0
    block_words = block_words or _choose_block_size(
        total_words, target_metrics["smallest"] or 0, metrics["n_rows"]
    )

    # An allocation weight of at least one full block always receives a block, so no target is rounded down to zero.
    allocation_weights = sources.filter("target > 0").selectExpr(
        "source",
        f"greatest(target, {block_words}) AS votes",
        f"if(target < {block_words}, 1, capacity DIV {block_words}) AS most_seats",
    )
    total_weight = (
        allocation_weights.selectExpr(
            "bigint(round(sum(CAST(votes AS DECIMAL(38, 6)))))"
        ).first()[0]
        or 0
    )
    quotas = allocate_shard_quotas(
        allocation_weights, round(total_weight / block_words), blocks_per_shard
    )
    sampled_blocks = _sample_blocks(
        join_null_safe(quotas, sources, ["source"]), block_words, seed
    )

    shuffled = with_running_total(
        df, ["source"], [xxhash64(lit(seed), "row_key"), "row_key"], "size"
    )
    layout = shuffled.selectExpr(
        "row_key", "source", "size", "running_total - size AS start"
    )
    layout = materialize(join_null_safe(layout, sources, ["source"]), as_table=True)
    pieces = join_null_safe(
        _split_into_blocks(layout, block_words, max_epochs),
        sampled_blocks,
        ["source", "block"],
    )
    return Mix(docs, block_words, sources.drop("capacity"), quotas, layout, pieces)


def _choose_block_size(total_words: int, smallest_target: float, n_docs: int) -> int:
    """Return 1/64 of the smallest target, bounded so that blocks do not outnumber the documents of a large corpus."""
    min_block_words = total_words // max(n_docs, 1 << 16)
    return int(min(DEFAULT_BLOCK_WORDS, max(1, min_block_words, smallest_target // 64)))


def _sample_blocks(quotas: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Select a source `block` for each quota slot, using a seeded permutation of the runs in each epoch."""

    def first_block_sql(epoch: str) -> str:
        return f"({epoch} * source_size + {block_words - 1}) DIV {block_words}"

    new_run_sql = f"bigint(pmod(CAST(run AS DECIMAL(18)) * {STRIDE} + xxhash64({seed}, source, epoch), n_runs))"
    return (
        quotas.withColumn(
            "seat", expr("explode(sequence(first_seat, first_seat + quota - 1))")
        )
        .withColumn("epoch", expr(f"seat * {block_words} DIV source_size"))
        .withColumn("first", expr(first_block_sql("epoch")))
        .withColumn(
            "end",
            expr(
                f"least({first_block_sql('(epoch + 1)')}, capacity DIV {block_words})"
            ),
        )
        .selectExpr(
            "*",
            f"(seat - first) DIV {BLOCKS_PER_RUN} AS run",
            f"(end - first) DIV {BLOCKS_PER_RUN} AS n_runs",
        )
        .selectExpr(
            "shard",
            "source",
            f"seat + if(run < n_runs, {new_run_sql} - run, 0) * {BLOCKS_PER_RUN} AS block",
        )
    )


def _split_into_blocks(
    layout: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Return one row per document, epoch and overlapping block, with the document's word range in that block."""
    blocks_sql = (
        f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
    )
    block_size_sql = f"least(greatest(bigint(round(target)), 1), {block_words})"
    return (
        layout.filter("size > 0")
        .withColumn("epoch", expr(f"explode(sequence(0, {max_epochs - 1}))"))
        .withColumn("offset", expr("epoch * source_size + start"))
        .withColumn("block", expr(f"explode({blocks_sql})"))
        .withColumn("first_word", expr(f"greatest(block * {block_words} - offset, 0)"))
        .withColumn(
            "n_words",
            expr(
                f"least(block * {block_words} + {block_size_sql} - offset, size) - first_word"
            ),
        )
        .filter("n_words > 0")
        .select(
            "row_key",
            "source",
            "size",
            "start",
            "epoch",
            "block",
            "first_word",
            "n_words",
        )
    )
