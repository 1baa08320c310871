"""Tests for group texts, encoders, the vector index and the latent encoder."""

from __future__ import annotations

import io
import json
import random
import urllib.request

import numpy as np
import pytest

from storymart.embeddings import latent, texts
from storymart.embeddings.encoders import (
    HashingEncoder,
    HttpEncoder,
    encode_and_validate,
)
from storymart.embeddings.vectors import (
    VECTORS,
    WORK_LIST,
    ModelMismatchError,
    build_vector_index,
    sync_vector_index,
)
from storymart.sources.store import Store
from storymart.warehouse.loads import EMBEDDING_INPUT_SCHEMA
from storymart.warehouse.structure import build_group_members
from storymart.warehouse.tables import group_table, node_table
from tests.building import (
    LATER_DATE,
    WRITE_DATE,
    make_df,
    collect_sorted_rows,
    make_task,
    make_tasks_df,
)


def collect_group_texts(spark, *rows: dict, **options) -> list[tuple]:
    """Return (group ID, full body, solution body, description source, description body) for each group."""
    members = build_group_members(make_tasks_df(spark, *rows))
    texts_df = texts.build_group_texts(
        group_table(members), node_table(members), **options
    )
    text_rows = collect_sorted_rows(
        texts_df, "group_id", "embedding_type", "description_source", "body"
    )
    return [
        (full[0], full[3], solution[3], *description[2:])
        for full, description, solution in zip(*[iter(text_rows)] * 3)
    ]


def make_embedding_inputs(spark, n_groups: int):
    rows = [
        (group_id, "full", f"story {group_id}", None, None, WRITE_DATE)
        for group_id in range(n_groups)
    ]
    return make_df(
        spark,
        EMBEDDING_INPUT_SCHEMA,
        *rows,
        (0, "hu_description", "", None, None, WRITE_DATE),
    )


def test_texts_are_ordered_by_depth_create_date_and_id(spark):
    short_anchor_tasks = [
        make_task(1, None, "ab"),
        make_task(2, 1, "late", create_date=LATER_DATE),
        make_task(3, 1, "<br>"),
        make_task(4, 1, "early"),
    ]
    long_anchor_tasks = [make_task(6, None, "ab🙂"), make_task(7, 6, "unused")]
    assert collect_group_texts(
        spark,
        *short_anchor_tasks,
        make_task(5, 3, "deep", state="1_done"),
        *long_anchor_tasks,
        make_task(8),
        min_anchor_chars=3,
    ) == [
        (
            1,
            "ab\nearly\nlate\ndeep",
            "deep\nab\nearly\nlate",
            "anchor_plus_children",
            "ab\nearly\nlate",
        ),
        (6, "ab🙂\nunused", "ab🙂\nunused", "anchor_only", "ab🙂"),
        (8, "", "", "anchor_only", ""),
    ]


def test_segmentation_preserves_text_when_depth_and_date_are_tied(
    harsh_spark, monkeypatch
):
    rng = random.Random(5)
    rows = [make_task(0, None, "top"), make_task(500, None, "small group")]
    rows += [
        make_task(
            n, 0, rng.choice(["", f"text {n}"]), state=rng.choice([None, "1_done"])
        )
        for n in range(1, 120)
    ]
    unsegmented_texts = collect_group_texts(harsh_spark, *rows)
    monkeypatch.setattr(texts, "SEGMENT_BYTES", 500)
    assert collect_group_texts(harsh_spark, *rows) == unsegmented_texts
    segmented_df = texts.with_segments(
        node_table(build_group_members(make_tasks_df(harsh_spark, *rows)))
    )
    assert (
        max(n for _, n in collect_sorted_rows(segmented_df.groupBy("segment").count()))
        <= 8
    )


def test_hashing_encoder_does_not_truncate_texts():
    vectors = HashingEncoder(32)(["", " ", "x" * 50_000, "x" * 50_000 + "y", ""])
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)
    assert len(np.unique(vectors, axis=0)) == 4 and (vectors[0] == vectors[4]).all()


@pytest.mark.parametrize("answer", [{"embeddings": [[1, 2]]}, {"embedding": [1, 2]}])
def test_http_encoder_sends_and_parses_json(monkeypatch, answer):
    def fake_urlopen(request, timeout):
        assert (json.loads(request.data), timeout) == (
            {"model": "m", "input": ["hola"]},
            120,
        )
        return io.BytesIO(json.dumps(answer).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert encode_and_validate(
        HttpEncoder("http://models.invalid/embed", "m"), ["hola"]
    ).tolist() == [[1, 2]]


@pytest.mark.parametrize(
    "answer",
    [None, [[1.0]], [[1.0], None], [[1.0], []], [[1.0], [1.0, 2.0]], [[1.0], [np.nan]]],
)
def test_invalid_encoder_response_is_rejected(answer):
    with pytest.raises(ValueError, match="The model"):
        encode_and_validate(lambda _: answer, ["a", "b"])


def test_resumed_index_build_encodes_only_missing_texts(spark, root, monkeypatch):
    encoded_count = spark.sparkContext.accumulator(0)
    encoder = HashingEncoder(8)
    original_publish = Store.publish

    def counting_encoder(batch):
        encoded_count.add(len(batch))
        return encoder(batch)

    def publish_and_interrupt(store):
        original_publish(store)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Store, "publish", publish_and_interrupt)
        build_vector_index(
            make_embedding_inputs(spark, 12),
            counting_encoder,
            root,
            texts_per_instalment=4,
        )
    assert 0 < Store(spark, root).read(VECTORS).count() < 12

    index_df = build_vector_index(
        make_embedding_inputs(spark, 12), counting_encoder, root
    )
    assert collect_sorted_rows(index_df, "group_id", "embedding") == [
        (n, list(encoder([f"story {n}"])[0])) for n in range(12)
    ]
    assert encoded_count.value == 12


def test_model_mismatch_is_rejected_unless_reencoding(spark, root):
    def wrong_dim_encoder(batch):
        return np.ones((len(batch), 3))

    wrong_dim_encoder.model = "hashing-8"
    build_vector_index(make_embedding_inputs(spark, 2), HashingEncoder(8), root)
    for encoder in (HashingEncoder(16), wrong_dim_encoder):
        with pytest.raises(ModelMismatchError):
            build_vector_index(make_embedding_inputs(spark, 3), encoder, root)
    index_df = build_vector_index(
        make_embedding_inputs(spark, 3), HashingEncoder(16), root, reencode=True
    )
    assert collect_sorted_rows(index_df, "size(embedding)") == [(16,)] * 3


def test_sync_keeps_fresh_vectors_and_next_build_backfills_missing(spark, root):
    index_df = build_vector_index(
        make_embedding_inputs(spark, 3), HashingEncoder(8), root
    )
    groups = make_df(
        spark,
        "group_id bigint, max_write_date timestamp_ntz",
        (0, WRITE_DATE),
        (1, LATER_DATE),
    )
    sync_vector_index(groups, index_df, root)
    store = Store(spark, root)
    assert collect_sorted_rows(store.read(VECTORS), "group_id") == [(0,)]
    assert collect_sorted_rows(store.read(WORK_LIST).groupBy("status").count()) == [
        ("missing", 4),
        ("stale", 1),
    ]
    assert collect_sorted_rows(
        build_vector_index(make_embedding_inputs(spark, 2), HashingEncoder(8), root),
        "group_id",
    ) == [(0,), (1,)]


def test_saved_latent_model_embeds_unseen_texts_by_topic(spark, root):
    rng = random.Random(1)
    topics = [
        [f"{topic}{n}" for n in range(12)] for topic in ("factura", "stock", "login")
    ]
    corpus = [(n, " ".join(rng.sample(topics[n % 3], 5))) for n in range(150)]
    model = latent.train(
        latent.with_hashed_terms(make_df(spark, "id int, t string", *corpus), "t"),
        dim=3,
    )
    latent.save(spark, model, root)

    holdout_df = make_df(
        spark,
        "id int, t string",
        *enumerate(["<p>FACTURA1</p>", "factura7", "stock3", "never seen"]),
    )
    encoded_df = latent.encode(
        latent.with_hashed_terms(holdout_df, "t"), latent.load(spark, root)
    )
    invoice, other_invoice, stock, unknown = (
        np.array(row[1]) for row in collect_sorted_rows(encoded_df, "id", "embedding")
    )
    assert (
        invoice @ other_invoice > 0.95
        and abs(invoice @ stock) < 0.2
        and not unknown.any()
    )


def test_latent_model_keeps_every_term_of_large_vocabulary(spark):
    corpus = spark.range(240_000).selectExpr("id", "concat('term', id DIV 2) AS t")
    terms = latent.with_hashed_terms(corpus.coalesce(2), "t")
    encoded_df = latent.encode(terms, latent.train(terms, dim=4, passes=2))
    assert (
        encoded_df.filter(
            "array_max(embedding) = 0 AND array_min(embedding) = 0"
        ).count()
        == 0
    )
