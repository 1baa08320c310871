"""Brute-force checks of job invariants, for results that a SQL definition cannot fully specify.

Each check is named after its job and takes the job's result and the input data directory.
"""

from __future__ import annotations

import csv
import json
import re
from datetime import datetime
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from storymart.plans.definitions import build_definition_sql
from storymart.plans.evaluation.jobs import OFFLINE_MODELS
from storymart.plans.inspection.jobs import LAKE_RELATIONS
from storymart.sources.schemas import LAKE_SCHEMAS, TASK_TYPES
from tests.comparing import assert_same_rows, run_query

CHECKS = {}


def check(function):
    CHECKS[function.__name__] = function
    return function


def table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def get_expected_rows_by_key(name: str, data_dir: str, key: str) -> dict:
    return {
        row[key]: row
        for row in run_query(build_definition_sql(name), data_dir).to_pylist()
    }


def normalize_vector(vector) -> np.ndarray:
    vector = np.asarray(vector, np.float64)
    return vector / (np.linalg.norm(vector) or 1)


def read_stored_vectors(data_dir: str, embedding_type: str) -> dict[int, dict]:
    rows = table(data_dir, "group_vector").to_pylist()
    return {
        row["group_id"]: row for row in rows if row["embedding_type"] == embedding_type
    }


def as_json_values(row: dict) -> dict:
    return {
        k: v.isoformat(timespec="microseconds") if isinstance(v, datetime) else v
        for k, v in row.items()
    }


def assert_approx_percentile(estimate, values: list, quantile: float) -> None:
    values = np.array([v for v in values if v is not None])
    if not len(values):
        assert estimate is None
        return
    assert estimate in values
    assert (values < estimate).mean() <= quantile + 0.01 and (
        values <= estimate
    ).mean() >= quantile - 0.01


@check
def warehouse_full_load(result, data_dir):
    (report,) = result.to_pylist()
    write_dates = [
        row["write_date"]
        for row in get_expected_rows_by_key("raw_tasks", data_dir, "hu_id").values()
        if row["write_date"]
    ]
    assert report.pop("elapsed_seconds") >= 0
    assert report == {
        "mode": "full",
        "group_rows": len(
            get_expected_rows_by_key("group_partner", data_dir, "group_id")
        ),
        "node_rows": len(
            get_expected_rows_by_key("task_hierarchy", data_dir, "task_id")
        ),
        "watermark": max(write_dates, default=datetime(1900, 1, 1)),
    }


@check
def warehouse_weekly_loads(result, data_dir):
    weeks = run_query(
        "SELECT DISTINCT date_trunc('week', received_at)::DATE AS week FROM project_task_change",
        data_dir,
    )
    expected, old_nodes, watermark = [], {}, None
    for load_no, week in enumerate([None, *sorted(weeks["week"].to_pylist())]):
        received_filter = f"received_at < DATE '{week}' + 7" if week else "false"
        source = run_query(
            f"""WITH project_task_change AS (SELECT * FROM main.project_task_change WHERE {received_filter})
                SELECT * FROM ({build_definition_sql("task_change_merge")}) WHERE create_date >= DATE '2024-10-02'""",
            data_dir,
        )
        structure_sql = f"WITH project_task AS (SELECT * FROM source) SELECT * FROM ({build_definition_sql('task_structure')})"
        new_nodes = {
            row["task_id"]: row
            for row in run_query(structure_sql, data_dir, source=source).to_pylist()
        }
        write_dates = {
            row["id"]: row["write_date"]
            for row in source.to_pylist()
            if row["write_date"]
        }
        affected_groups = {
            nodes[task_id]["anchor_task_id"]
            for nodes in (old_nodes, new_nodes)
            for task_id in nodes
            if old_nodes.get(task_id) != new_nodes.get(task_id)
        }
        if watermark:
            affected_groups |= {
                new_nodes[task_id]["anchor_task_id"]
                for task_id in new_nodes
                if write_dates.get(task_id, watermark) > watermark
            }
        groups = {row["anchor_task_id"] for row in new_nodes.values()}
        new_watermark = max(write_dates.values(), default=datetime(1900, 1, 1))
        counts = [
            len(affected_groups & groups),
            len(affected_groups - groups),
            len(groups),
            len(new_nodes),
        ]
        expected.append(
            [
                load_no,
                "incremental" if week else "full",
                week,
                watermark,
                new_watermark,
                *counts,
            ]
        )
        old_nodes, watermark = new_nodes, new_watermark
    assert [
        list(row.values()) for row in result.sort_by("load_no").to_pylist()
    ] == expected


@check
def table_census(result, data_dir):
    for row in result.to_pylist():
        with open(f"{data_dir}/{row['table_name']}.parquet", "rb") as file:
            assert row["total_size_bytes"] == len(file.read())
        assert re.fullmatch(r"\d+ (bytes|kB|MB)", row["total_size"])


@check
def column_census(result, data_dir):
    tasks = table(data_dir, "project_task")
    populated_columns = [
        name for name in tasks.column_names if tasks[name].null_count < len(tasks)
    ]
    assert result["column_name"].to_pylist() == populated_columns
    for row in result.to_pylist():
        column = tasks[row["column_name"]]
        exact_distinct = pc.count_distinct(column).as_py()
        assert (
            tasks.column_names[row["ord"] - 1],
            row["data_type"],
        ) in TASK_TYPES.items()
        assert row["null_frac"] == column.null_count / len(tasks)
        assert abs(row["n_distinct"] - exact_distinct) <= max(2, 0.05 * exact_distinct)


@check
def lake_profile_sweep(result, data_dir):
    expected = set()
    for name in LAKE_SCHEMAS:
        lake_table = table(data_dir, name)
        for field, column in zip(
            lake_table.schema, lake_table.columns if len(lake_table) else ()
        ):
            n_rows, n_nulls = len(column), column.null_count
            n_distinct = (
                None
                if pa.types.is_nested(field.type)
                else len(set(column.drop_null().to_pylist()))
            )
            expected.add(
                (
                    name,
                    field.name,
                    n_rows,
                    n_nulls,
                    n_nulls / n_rows,
                    n_distinct,
                    n_distinct == n_rows,
                )
            )
    assert len(result) == len(expected)
    assert {tuple(row.values()) for row in result.to_pylist()} == expected


@check
def orphan_report(result, data_dir):
    tasks = {row["id"]: row for row in table(data_dir, "project_task").to_pylist()}
    for row in result.to_pylist():
        assert json.loads(row["row_data"]) == as_json_values(tasks[row["id"]])


CHECKS["declared_orphans"] = orphan_report


@check
def duplicate_link_rows(result, data_dir):
    links = table(data_dir, "project_task_user_rel").to_pylist()
    for row in result.to_pylist():
        duplicates = [
            links[int(locator.rsplit("#")[1])] for locator in set(row["row_locators"])
        ]
        assert (
            duplicates
            == [{"task_id": row["task_id"], "user_id": row["user_id"]}]
            * row["n_locators"]
        )


@check
def approx_frequent_values(result, data_dir):
    tasks = table(data_dir, "project_task")
    for name in ("project_id", "partner_id", "owner_id", "parent_id"):
        counts = {
            row["values"]: row["counts"]
            for row in pc.value_counts(tasks[name].drop_null()).to_pylist()
        }
        reported = {
            row["frequent_value"]: row
            for row in result.to_pylist()
            if row["column_name"] == name
        }
        assert {value for value, n in counts.items() if n >= 0.01 * len(tasks)} <= set(
            reported
        )
        for value, row in reported.items():
            assert row["n_total"] == len(tasks)
            assert (
                abs(row["est_count"] - counts[value])
                <= 0.005 * len(tasks)
                <= counts[value]
            )


@check
def approx_text_lengths(result, data_dir):
    months = run_query(
        f"""SELECT date_trunc('month', create_date)::DATE AS month_start, list(plain_len) AS lengths
            FROM ({build_definition_sql("text_flags")}) JOIN project_task USING (id) GROUP BY 1""",
        data_dir,
    )
    lengths_by_month = dict(zip(*months.to_pydict().values()))
    assert len(result) == len(lengths_by_month)
    for row in result.to_pylist():
        lengths = lengths_by_month[row["month_start"]]
        assert (row["n_total"], row["plain_len_max"]) == (len(lengths), max(lengths))
        assert_approx_percentile(row["plain_len_p50"], lengths, 0.5)
        assert_approx_percentile(row["plain_len_p95"], lengths, 0.95)


@check
def approx_search_latency(result, data_dir):
    searches_by_day = {}
    for search in {
        row["search_id"]: row for row in table(data_dir, "search_log").to_pylist()
    }.values():
        for day in (None, search["searched_at"].date()):
            searches_by_day.setdefault(day, []).append(search)
    assert len(result) == len(searches_by_day)
    for row in result.to_pylist():
        searches = searches_by_day[row["search_day"]]
        n_tickets = len({search["ticket_id"] for search in searches} - {None})
        assert row["n_searches"] == len(searches)
        assert abs(row["n_tickets"] - n_tickets) <= max(2, 0.05 * n_tickets)
        for name in ("total_ms", "rerank_ms"):
            assert_approx_percentile(
                row[f"p95_{name}"], [search[name] for search in searches], 0.95
            )


@check
def full_text(result, data_dir):
    groups = get_expected_rows_by_key("group_table", data_dir, "group_id")
    for row in result.to_pylist():
        text, body = row.pop("embedding_text"), row.pop("body")
        header_values = [value for value in row.values() if value is not None]
        lines = text.split("\n")
        assert [line.split(": ")[1][:19] for line in lines[: len(header_values)]] == [
            str(value)[:19] for value in header_values
        ]
        remaining_text = "\n".join(lines[len(header_values) :])
        linked_ids = [
            groups[row["group_id"]][f"{name}_ids"]
            for name in ("helpdesk_ticket", "sale_order", "sale_line")
        ]
        assert remaining_text.startswith(body)
        assert [
            int(number) for number in re.findall(r"-?\d+", remaining_text[len(body) :])
        ] == sum(linked_ids, [])


@check
def solution_text(result, data_dir):
    for row in result.to_pylist():
        header_template = "Group: {group_id}\nDone: {done_nodes}\nIn progress: {in_progress_nodes}\nCanceled: {canceled_nodes}"
        assert row["embedding_text"] == "\n".join(
            filter(None, [header_template.format(**row), row["body"]])
        )


@check
def embedding_input_load(result, data_dir):
    groups, descriptions = (
        get_expected_rows_by_key(name, data_dir, "group_id")
        for name in ("group_table", "description_text")
    )
    bodies = {
        name: get_expected_rows_by_key(f"{name}_text", data_dir, "group_id")
        for name in ("full", "solution")
    }
    meta_keys_by_type = {
        "full": ["root_id", "node_count", "max_depth", "min_create_date"],
        "solution": ["done_nodes", "in_progress_nodes", "canceled_nodes"],
        "hu_description": ["anchor_task_id", "anchor_hu_id", "description_source"],
    }
    rows = result.to_pylist()
    assert (
        len(rows)
        == len({(row["group_id"], row["embedding_type"]) for row in rows})
        == 3 * len(groups)
    )
    assert (
        len(
            {
                row[name]
                for row in rows
                for name in ("embedded_at", "created_at", "updated_at")
            }
        )
        <= 1
    )
    for row in rows:
        group_id = row["group_id"]
        embedding_type = row["embedding_type"]
        expected = {
            **row,
            **groups[group_id],
            **descriptions[group_id],
            "anchor_task_id": group_id,
            "anchor_hu_id": group_id,
        }
        meta_keys = [
            "group_id",
            "project_id",
            "partner_id",
            "max_write_date",
            "embedded_at",
            *meta_keys_by_type[embedding_type],
        ]
        assert json.loads(row["meta"]) == as_json_values(
            {key: expected[key] for key in meta_keys}
        )
        assert (row["project_id"], row["partner_id"]) == (
            expected["project_id"],
            expected["partner_id"],
        )
        if embedding_type == "hu_description":
            assert row["embedding_text"] == expected["embedding_text"]
        else:
            assert bodies[embedding_type][group_id]["body"] in row["embedding_text"]


@check
def vector_index_build(result, data_dir):
    texts = {
        group_id: row["embedding_text"]
        for group_id, row in get_expected_rows_by_key(
            "description_text", data_dir, "group_id"
        ).items()
    }
    rows = result.to_pylist()
    expected = [
        (g, embedding_type)
        for g in texts
        for embedding_type in ("full", "solution", "hu_description")[
            : 2 + bool(texts[g])
        ]
    ]
    assert sorted((row["group_id"], row["embedding_type"]) for row in rows) == sorted(
        expected
    )
    embeddings_by_text = {}
    for row in rows:
        assert row["embedding_dim"] == len(row["embedding"]) == 64
        assert np.allclose([row["l2_norm"], np.linalg.norm(row["embedding"])], 1)
        text = (
            texts[row["group_id"]]
            if row["embedding_type"] == "hu_description"
            else object()
        )
        assert embeddings_by_text.setdefault(text, row["embedding"]) == row["embedding"]
    assert len(set(map(tuple, embeddings_by_text.values()))) >= 0.95 * len(
        embeddings_by_text
    )


@check
def embedding_benchmark_run(result, data_dir):
    rows = result.sort_by("model_id").to_pylist()
    assert [list(row.values())[:5] for row in rows] == [
        [1, "model_a", 10, 9, 64],
        [1, "model_b", 10, 9, 32],
    ]
    for row in rows:
        assert row["consistency"] == 1 and 0 <= row["hit_at_1"] <= 1
        assert 0 <= row["avg_latency_ms"] <= row["p95_latency_ms"]


@check
def embed_texts(result, data_dir):
    bodies = get_expected_rows_by_key("full_text", data_dir, "group_id")
    rows = result.to_pylist()
    assert sorted((row["group_id"], row["model_id"]) for row in rows) == sorted(
        product(bodies, OFFLINE_MODELS)
    )
    for row in rows:
        assert bodies[row["group_id"]]["body"] in row["embedding_text"]
        assert (
            row["vector_1"]
            == row["vector_2"]
            == list(OFFLINE_MODELS[row["model_id"]]([row["embedding_text"]])[0])
        )
        assert min(row["latency_1_ms"], row["latency_2_ms"]) > 0


@check
def vector_clusters(result, data_dir):
    unit_vectors = {
        g: normalize_vector(row["embedding"])
        for g, row in read_stored_vectors(data_dir, "full").items()
        if any(row["embedding"])
    }
    rows = result.to_pylist()
    assert sorted(row["group_id"] for row in rows) == sorted(unit_vectors)
    centroids = {row["cluster_no"]: row["centre"] for row in rows}
    assert set(centroids) <= set(range(16))
    for row in rows:
        distances = {
            cluster_no: np.square(unit_vectors[row["group_id"]] - centroid).sum()
            for cluster_no, centroid in centroids.items()
        }
        assert row["centre"] == centroids[row["cluster_no"]]
        assert np.allclose(
            [distances[row["cluster_no"]], min(distances.values())], row["sq_distance"]
        )
    if rows:
        unexplained_variance_ratio = sum(row["sq_distance"] for row in rows) / (
            np.var(list(unit_vectors.values()), axis=0).sum() * len(rows)
        )
        assert unexplained_variance_ratio <= 0.7
        return unexplained_variance_ratio


@check
def approx_nearest_neighbour(result, data_dir):
    stored_vectors = read_stored_vectors(data_dir, "full")
    rows = result.to_pylist()
    assert sorted(row["group_id"] for row in rows) == (
        sorted(stored_vectors) if len(stored_vectors) > 1 else []
    )
    index_by_group = {g: i for i, g in enumerate(stored_vectors)}
    unit_vectors = np.array(
        [normalize_vector(row["embedding"]) for row in stored_vectors.values()]
    )
    n_hits = 0
    for row in rows:
        group_id = row["group_id"]
        neighbour_id = row["neighbour_id"]
        cosines = unit_vectors @ unit_vectors[index_by_group[group_id]]
        projects = (
            stored_vectors[group_id]["project_id"],
            stored_vectors[neighbour_id]["project_id"],
        )
        assert group_id != neighbour_id and np.isclose(
            row["cosine"], cosines[index_by_group[neighbour_id]]
        )
        assert row["same_project"] == (
            None if None in projects else projects[0] == projects[1]
        )
        n_hits += (
            row["cosine"] >= np.delete(cosines, index_by_group[group_id]).max() - 1e-6
        )
    assert n_hits >= 0.9 * len(rows)
    return n_hits / max(len(rows), 1)


@check
def approx_vector_recall(result, data_dir):
    exact = run_query(build_definition_sql("vector_recall"), data_dir)
    key_columns = ["ticket_id", "embedding_type", "rank_no"]
    assert_same_rows(result.select(key_columns), exact.select(key_columns))
    rerank_sql = f"""
        SELECT ticket_id, embedding_type, group_id, cosine, row_number() OVER (
            PARTITION BY ticket_id, embedding_type ORDER BY round(cosine, 9) DESC, group_id) AS rank_no
        FROM ({build_definition_sql("ticket_cosines")}) SEMI JOIN found USING (ticket_id, embedding_type, group_id)"""
    assert_same_rows(result, run_query(rerank_sql, data_dir, found=result))
    recall_sql = """
        SELECT avg((cosine >= bar - 1e-6)::INT) AS good
        FROM found JOIN (SELECT ticket_id, embedding_type, min(cosine) AS bar FROM exact GROUP BY ALL)
            USING (ticket_id, embedding_type)
        GROUP BY embedding_type"""
    recalls = run_query(recall_sql, data_dir, found=result, exact=exact)[
        "good"
    ].to_pylist()
    assert all(recall >= 0.9 for recall in recalls)
    return recalls


@check
def ticket_project_classifier(result, data_dir):
    tickets = {
        row["id"]: row
        for row in table(data_dir, "helpdesk_ticket").to_pylist()
        if row["embedding"] is not None
    }
    projects = set(
        table(data_dir, "group_vector")["project_id"].drop_null().to_pylist()
    ) or {None}
    rows = result.to_pylist()
    predictions_by_vector = {}
    assert sorted(row["ticket_id"] for row in rows) == sorted(tickets)
    for row in rows:
        ticket = tickets[row["ticket_id"]]
        predicted = row["predicted_project_id"]
        assert predicted in projects and row["given_project_id"] == ticket["project_id"]
        assert (
            predictions_by_vector.setdefault(tuple(ticket["embedding"]), predicted)
            == predicted
        )
    is_correct = (
        pc.equal(result["predicted_project_id"], result["given_project_id"])
        .drop_null()
        .to_pylist()
    )
    if len(is_correct) >= 50:
        assert np.mean(is_correct) >= 0.7
        return np.mean(is_correct)


@check
def learned_text_encoder(result, data_dir):
    plain_text_expr = "regexp_replace(description_clean, '&(nbsp|#160);', ' ', 'gi')"
    terms_expr = rf"regexp_extract_all(lower({plain_text_expr}), '[\p{{L}}\p{{Nd}}]+')"
    tokenized = run_query(
        f"SELECT id, {terms_expr} FROM ({build_definition_sql('text_flags')})", data_dir
    )
    terms_by_task = {
        task_id: tuple(terms)
        for task_id, terms in zip(*tokenized.to_pydict().values())
        if terms
    }
    vectors = {row["id"]: np.array(row["embedding"]) for row in result.to_pylist()}
    vectors_by_terms = {}
    term_counts = sorted(zip(result["id"].to_pylist(), result["n_terms"].to_pylist()))
    assert term_counts == sorted(
        (task_id, len(terms)) for task_id, terms in terms_by_task.items()
    )
    for task_id, vector in vectors.items():
        assert len(vector) == 64 and (
            not vector.any() or np.isclose(np.linalg.norm(vector), 1)
        )
        assert (
            vectors_by_terms.setdefault(terms_by_task[task_id], vector) == vector
        ).all()
    assert sum(not vector.any() for vector in vectors.values()) <= 0.05 * len(vectors)

    links = (
        table(data_dir, "project_task").select(["id", "parent_id"]).to_pydict().values()
    )
    parent_child_cosines = [
        vectors[a] @ vectors[b]
        for a, b in zip(*links)
        if a != b and a in vectors and b in vectors
    ]
    if len(parent_child_cosines) >= 1000:
        matrix = np.array(list(vectors.values()))
        mean_pairwise_cosine = (
            np.square(matrix.sum(axis=0)).sum() - np.square(matrix).sum()
        ) / (len(matrix) * (len(matrix) - 1))
        assert np.mean(parent_child_cosines) - mean_pairwise_cosine >= 0.25
        return np.mean(parent_child_cosines) - mean_pairwise_cosine


@check
def learned_reranker(result, data_dir):
    holdout_sql = f"""
        SELECT search_id, rank_no, list_contains(useful, rank_no) AS useful
        FROM (SELECT *, unnest(range(1, n_shown + 1)) AS rank_no FROM ({build_definition_sql("judged_searches")}))
        WHERE searched_at >= TIMESTAMP '2026-03-30'"""
    assert_same_rows(
        result.select(["search_id", "rank_no", "useful"]),
        run_query(holdout_sql, data_dir),
    )
    rerank_select = "SELECT * REPLACE (row_number() OVER (PARTITION BY search_id ORDER BY p_useful DESC, rank_no) AS new_rank)"
    assert_same_rows(
        result,
        run_query(
            f"{rerank_select} FROM found WHERE p_useful BETWEEN 0 AND 1",
            data_dir,
            found=result,
        ),
    )
    probabilities = result["p_useful"].to_numpy()
    is_useful = result["useful"].to_numpy()
    if len(result) >= 500:
        roc_auc = (
            np.sign(
                probabilities[is_useful][:, None] - probabilities[~is_useful]
            ).mean()
            + 1
        ) / 2
        assert roc_auc >= 0.73
        return roc_auc


@check
def lake_key_audit(result, data_dir):
    def read_keys(table_name: str, columns: str) -> list[tuple]:
        return list(
            zip(
                *table(data_dir, table_name)
                .select(columns.split(","))
                .to_pydict()
                .values()
            )
        )

    expected = []
    for relation in list(csv.reader(LAKE_RELATIONS.read_text().splitlines()))[1:]:
        child_keys, parent_keys = read_keys(*relation[:2]), set(
            read_keys(*relation[2:])
        )
        orphans = [
            key for key in child_keys if None not in key and key not in parent_keys
        ]
        expected.append(
            (
                *relation,
                len(child_keys),
                sum(None in key for key in child_keys),
                len(orphans),
                len(set(orphans)),
            )
        )
    assert sorted(zip(*result.to_pydict().values())) == sorted(expected)


def compute_retrieval_metrics(
    ranked: pa.Table, order_by: str, data_dir: str
) -> tuple[int, float, float]:
    """Return the number of tickets with tasks, and their hit rate and mean reciprocal rank over the top five groups."""
    metrics_sql = f"""
        SELECT count(*), coalesce(avg((place IS NOT NULL)::INT), 0), coalesce(avg(coalesce(1 / place, 0)), 0)
        FROM (
            SELECT min(place) AS place
            FROM ({build_definition_sql("node_table")}) AS nodes
            JOIN helpdesk_ticket ON id = helpdesk_ticket_id
            LEFT JOIN (
                SELECT ticket_id, group_id, row_number() OVER (PARTITION BY ticket_id ORDER BY {order_by}) AS place
                FROM ranked QUALIFY place <= 5
            ) AS shown ON ticket_id = id AND shown.group_id = nodes.group_id
            GROUP BY id
        )"""
    return tuple(
        run_query(metrics_sql, data_dir, ranked=ranked).to_pylist()[0].values()
    )


@check
def semantic_rerank(result, data_dir):
    rows = result.sort_by(
        [("ticket_id", "ascending"), ("rank_no", "ascending")]
    ).to_pylist()
    for prev_row, row in zip(rows, rows[1:]):
        if prev_row["ticket_id"] == row["ticket_id"]:
            assert (
                row["rank_no"] == prev_row["rank_no"] + 1
                and row["score"] <= prev_row["score"] + 1e-9
            )
    n_tickets, _, reranked_mrr = compute_retrieval_metrics(result, "rank_no", data_dir)
    if n_tickets >= 50:
        assert (
            reranked_mrr >= compute_retrieval_metrics(result, "fused_rank", data_dir)[2]
        )


@check
def search_fallback(result, data_dir):
    baseline = run_query(build_definition_sql("hybrid_ticket_search"), data_dir)
    assert (
        compute_retrieval_metrics(result, "rank_no", data_dir)[1]
        >= compute_retrieval_metrics(baseline, "rank_no", data_dir)[1]
    )
    assert set(result["ticket_id"].to_pylist()) == set(
        table(data_dir, "helpdesk_ticket")["id"].to_pylist()
    )
