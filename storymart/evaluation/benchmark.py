"""Run a benchmark end to end: sample texts, call the models, store the run and summarize it."""

from __future__ import annotations

import math
import time
from collections.abc import Iterator, Mapping
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from storymart.embeddings.encoders import (
    ENCODE_BATCH_SIZE,
    Encoder,
    encode_and_validate,
)
from storymart.embeddings.texts import FULL
from storymart.evaluation.metrics import compute_trial_measures
from storymart.evaluation.runs import next_run_id, record_new_runs, get_run_summary
from storymart.functions.times import time_literal, utc_now
from storymart.operators.arrays import to_vector_column
from storymart.operators.ranking import get_top_n
from storymart.runtime import materialize_with_metrics
from storymart.sources.store import Store

SAMPLE_SIZE = 10

# Concurrent calls increase latency on a shared model server, so small samples use few tasks.
TEXTS_PER_TASK = 100

RESPONSE_SCHEMA = """
    model_id string, vector_1 array<double>, latency_1_ms double, vector_2 array<double>, latency_2_ms double"""


def select_evaluation_sample(
    inputs: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Select the first `sample_size` non-empty full texts by group id, numbered in `ordinal`.

    Sampling is deterministic, so runs on the same warehouse are comparable. Each task emits at most
    `sample_size` texts. Raises `ValueError` if too few texts are available.
    """
    sample, metrics = materialize_with_metrics(_select_first_texts(inputs, sample_size))
    _require_full_sample(sample_size, metrics["n_rows"])
    return sample.withColumnRenamed("group_id", "hu_group_id")


def call_models(
    texts: DataFrame,
    models: Mapping[str, Encoder],
    texts_per_call: int = ENCODE_BATCH_SIZE,
) -> tuple[DataFrame, int]:
    """Encode each `embedding_text` twice per model, adding both vectors and each call's average latency per text.

    The result is materialized so that reading it never repeats a model call. Also returns the number of texts.
    """
    if not models:
        raise ValueError("Name at least one model")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[i : i + texts_per_call]
            for batch in batches
            for i in range(0, len(batch), texts_per_call)
        ):
            chunk_texts = chunk["embedding_text"].to_pylist()
            for model_id, encoder in models.items():
                columns = {
                    **dict(zip(chunk.schema.names, chunk.columns)),
                    "model_id": [model_id] * len(chunk),
                }
                for attempt in (1, 2):
                    start = time.perf_counter()
                    columns[f"vector_{attempt}"] = to_vector_column(
                        encode_and_validate(encoder, chunk_texts)
                    )
                    columns[f"latency_{attempt}_ms"] = [
                        1000 * (time.perf_counter() - start) / len(chunk)
                    ] * len(chunk)
                yield pa.record_batch(columns)

    schema = StructType([*texts.schema, *StructType.fromDDL(RESPONSE_SCHEMA)])
    responses, metrics = materialize_with_metrics(
        texts.mapInArrow(encode_batches, schema)
    )
    return responses, metrics["n_rows"] // len(models)


def run_benchmark(
    inputs: DataFrame,
    models: Mapping[str, Encoder],
    root: str,
    sample_size: int = SAMPLE_SIZE,
    notes: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Compare `models` on a sample of the embedding inputs, store the run under `root` and return its summary."""
    started_at = time_literal(now or utc_now())
    store = Store(inputs.sparkSession, root)
    sample = _select_first_texts(inputs, sample_size).repartition(
        math.ceil(sample_size / TEXTS_PER_TASK), "group_id"
    )
    responses, n_texts = call_models(sample, models, texts_per_call=1)
    _require_full_sample(sample_size, n_texts)
    run_id = next_run_id(store)
    trials = responses.withColumns(
        {"run_id": lit(run_id).cast("bigint"), "called_at": started_at}
    )
    record_new_runs(store, compute_trial_measures(trials), notes)
    return get_run_summary(store, run_id)


def _select_first_texts(inputs: DataFrame, sample_size: int) -> DataFrame:
    texts = inputs.filter(f"embedding_type = '{FULL}' AND embedding_text != ''")
    texts = texts.select("group_id", "project_id", "partner_id", "embedding_text")
    return get_top_n(texts, ["group_id"], sample_size, rank="ordinal")


def _require_full_sample(sample_size: int, n_found: int) -> None:
    if n_found < sample_size:
        raise ValueError(
            f"Too few full texts for the sample: asked for {sample_size}, found {n_found}"
        )
