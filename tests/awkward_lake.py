"""A small synthetic data lake of edge cases: nulls, ties, cycles, skewed keys and malformed text."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storymart.sources.schemas import TABLE_SCHEMAS

TEXT_FRAGMENTS = (
    *(
        "login",
        "LOGIN",
        "factura",
        "Año",
        "año",
        "pedido42",
        "数据",
        "stock",
        "informe",
        "correo",
        "a_b",
        "𝐀given",
    ),
    *(
        "<p>",
        "</p>",
        "<b\nclass='x'>",
        "<>",
        "a < b",
        ">",
        "&nbsp;",
        "&NBSP;",
        "&#160;",
        "&amp;",
        "x²",
    ),
    *(" ", "  ", "\n", "\r", "\r\n", "\t", "\xa0", "\u2028", "\x85", "\x0b", "\x1c"),
    *('"', ",", "\\", '\\"', "🙂", "\\N", "#"),
    *("forgiven", "dadoñ", "when", "then", "cuando", "feature", "scenario :"),
)
STORY_MARKERS = (
    "Feature:",
    "SCENARIO \n:",
    "<b>feature</b>&nbsp;:",
    "then Given, WHEN",
    "dado-cuando🙂entonces",
)

# The scope cutoff, daylight saving gaps in Madrid, New York and Santiago, and a week boundary.
EDGE_CASE_TIMESTAMPS = (
    datetime(2024, 10, 2),
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 3, 9, 2, 30, 0, 123456),
    datetime(2025, 9, 7, 0, 30),
    datetime(2025, 12, 28, 23, 59, 59, 999999),
    datetime(2025, 12, 29),
    datetime(2026, 3, 29, 2, 30),
)
EDGE_CASE_HOURS = (
    None,
    0.0,
    -0.0,
    1.005,
    -1.005,
    2.675,
    0.005,
    0.0049999,
    0.1,
    0.2,
    1 / 3,
    1e-9,
    123456.785,
)
DUMPED_AT = datetime(2026, 3, 30)


def write_lake(lake_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every lake table as Parquet with its declared schema. Omitted tables are empty, omitted columns null."""
    lake_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, lake_dir / f"{name}.parquet")
    return str(lake_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def pick(*choices):
        return rng.choice(choices)

    def random_text() -> str:
        return pick("", " ").join(rng.choices(TEXT_FRAGMENTS, k=pick(0, 1, 2, 5, 30)))

    def random_vector(dim: int) -> list[float]:
        scale = pick(0, 1, 1, 1, 3, 0.5)
        return [scale * pick(-1, 0, 1, 1, rng.random()) for _ in range(dim)]

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = [
            *rows,
            *rng.choices(rows, k=len(rows) // 5),
            *[rows[0]] * (len(rows) // 2),
        ]
        return rng.sample(rows, len(rows))

    ids = [
        *range(-5, 150),
        *range(65500, 65600),
        *(2**62 + 10**9 * n + 1 for n in range(45)),
    ]
    rng.shuffle(ids)

    def random_task(
        task_id: int, parent_id: int | None, force_in_scope: bool = False
    ) -> dict:
        return {
            "id": task_id,
            "parent_id": parent_id,
            "description": pick(
                None,
                random_text(),
                random_text(),
                random_text(),
                random_text(),
                f"{random_text()} {pick(*STORY_MARKERS)} {random_text()}",
            ),
            **{
                name: pick(*EDGE_CASE_HOURS)
                for name in ("allocated_hours", "effective_hours", "remaining_hours")
            },
            "progress": pick(
                None, 0.0, 33.335, 50.0, 0.01, 999.995, 25000.0, -25000.0, 5e12
            ),
            "state": pick(
                None, "", "1_done", "1_done", "1_DONE", "01_in_progress", "1_canceled"
            ),
            "active": pick(None, True, False),
            "priority": pick(None, "", " 1"),
            "create_date": pick(
                *EDGE_CASE_TIMESTAMPS * 3,
                *(
                    ()
                    if force_in_scope
                    else (None, EDGE_CASE_TIMESTAMPS[0] - timedelta(microseconds=1))
                ),
            ),
            "write_date": pick(None, *EDGE_CASE_TIMESTAMPS),
            **{
                name: pick(None, 0, 1, 2, 10)
                for name in ("project_id", "owner_id", "stage_id", "sale_order_id")
            },
            "partner_id": pick(None, None, 1, 2, 3, 999),
            "helpdesk_ticket_id": pick(None, None, rng.randrange(30)),
        }

    chain_ids = ids[:70]
    cycle_ids = ids[70:82]
    other_ids = ids[82:]
    tasks = [
        random_task(child, parent, force_in_scope=True)
        for child, parent in zip(chain_ids, [None, *chain_ids])
    ]
    tasks += [
        random_task(child, parent, force_in_scope=True)
        for child, parent in zip(cycle_ids, [*cycle_ids[1:], cycle_ids[5]])
    ]
    tasks += [
        random_task(
            child, pick(None, 777, chain_ids[3], chain_ids[3], *rng.sample(ids, 3))
        )
        for child in other_ids[1:]
    ]
    tasks.append(random_task(other_ids[0], other_ids[0], force_in_scope=True))

    changes = []
    for change_id in range(90):
        task_id = pick(
            pick(*ids), pick(*ids), pick(*other_ids[:6], cycle_ids[7], 777, 778, 779)
        )
        full_update = {
            **random_task(task_id, pick(None, *rng.sample(ids, 2))),
            "write_date": pick(None, EDGE_CASE_TIMESTAMPS[-1], DUMPED_AT),
        }
        hours_only_update = {
            **next((row for row in tasks if row["id"] == task_id), full_update),
            "effective_hours": 7.5,
        }
        change_kind, row = pick(
            ("delete", {"id": task_id}),
            ("upsert", full_update),
            ("upsert", hours_only_update),
        )
        received_at = DUMPED_AT + timedelta(
            days=pick(0, 7, 7), microseconds=pick(0, -1)
        )
        changes.append(
            {
                **row,
                "change_id": change_id,
                "change_kind": change_kind,
                "received_at": received_at,
            }
        )

    def random_foreign_keys() -> dict:
        return {"project_id": pick(None, 0, 1, 2), "partner_id": pick(None, 1, 2, 999)}

    def random_suggestion() -> dict:
        scores = {
            name: pick(None, 0.0, 0.15, 0.35, 0.95, 1.0)
            for name in ("confidence", "vector_score")
        }
        return {
            **scores,
            "group_id": pick(None, 1),
            "same_project": pick(None, True, False),
            "same_partner": False,
        }

    search_times = {
        search_id: pick(*EDGE_CASE_TIMESTAMPS[-3:], DUMPED_AT)
        for search_id in range(40)
    }
    lags = [
        timedelta(hours=hours, microseconds=offset)
        for hours in (0, 24)
        for offset in (-1, 0, 1)
    ]
    return {
        "project_task": rng.sample(tasks, len(tasks)),
        "project_task_change": with_duplicates(changes),
        "project_task_user_rel": with_duplicates(
            [{"task_id": pick(777, *ids), "user_id": pick(None, 1, 2, 3)} for _ in ids]
        ),
        "res_partner": [
            {
                "id": partner_id,
                "name": pick(
                    None, "", " ", "Peña  SL", "PEN\u0303A SL", " pena\tsl", "Otra"
                ),
                "vat": pick(None, " ", "X", " x ", *[f"v{index // 2}"] * 40),
                "email": pick(
                    None, "", "x", *[f"E{(index + 1) // 2}@example.test"] * 40
                ),
            }
            for index, partner_id in enumerate(rng.sample(range(120), 120))
        ],
        "helpdesk_ticket": [
            {
                "id": n,
                "ticket_text": pick(None, random_text(), random_text()),
                "embedding": pick(None, random_vector(4), random_vector(4)),
                **random_foreign_keys(),
            }
            for n in range(25)
        ],
        "group_vector": [
            {
                "group_id": n,
                "embedding_type": embedding_type,
                "embedded_at": pick(*EDGE_CASE_TIMESTAMPS),
                "embedding": random_vector(4),
                **random_foreign_keys(),
            }
            for embedding_type, n_groups in {
                "full": 200,
                "solution": 40,
                "hu_description": 60,
                "Full": 2,
            }.items()
            for n in rng.sample([777, *ids], n_groups)
        ],
        "embedding_trial": with_duplicates(
            [
                {
                    "run_id": run_id,
                    "model_id": model_id,
                    "group_id": group_id,
                    "embedding_text": random_text(),
                    "vector_1": (
                        None
                        if model_id == "down"
                        else pick(None, *(random_vector(dim) for _ in range(9)))
                    ),
                    "vector_2": pick(None, *(random_vector(dim) for _ in range(9))),
                    "latency_1_ms": pick(1.0, 120000.0, rng.random()),
                    "latency_2_ms": 2.0,
                    "called_at": EDGE_CASE_TIMESTAMPS[-1]
                    - timedelta(days=age_days, microseconds=run_id == 4),
                    **random_foreign_keys(),
                }
                for run_id, age_days, n_texts in (
                    (1, 0, 60),
                    (2, 14, 2),
                    (3, 30, 1),
                    (4, 14, 20),
                )
                for model_id, dim in (("a", 3), ("B", 5), ("down", 2))[: 1 + run_id % 3]
                for group_id in ids[:n_texts]
            ]
        ),
        "search_log": with_duplicates(
            [
                {
                    "search_id": search_id,
                    "searched_at": searched_at,
                    "ticket_id": pick(None, 1, 2),
                    "variant_name": pick(None, "a", "A"),
                    "total_ms": pick(None, 5.0, rng.random()),
                    "suggestions": pick(
                        None,
                        *(
                            [random_suggestion() for _ in range(size)]
                            for size in (0, 3, 5, 7)
                        ),
                    ),
                    **random_foreign_keys(),
                }
                for search_id, searched_at in search_times.items()
            ]
        ),
        "search_feedback": with_duplicates(
            [
                {
                    "event_id": event_id,
                    "search_id": search_id,
                    "rank_no": pick(None, 0, 1, 2, 5, 6, 99),
                    "event_kind": pick(
                        "click", "useful", "useful", "apply", "no_relevant", "other"
                    ),
                    "event_at": search_times.get(search_id, DUMPED_AT) + pick(*lags),
                    "received_at": pick(EDGE_CASE_TIMESTAMPS[-1], DUMPED_AT),
                }
                for event_id, search_id in enumerate(rng.choices(range(45), k=300))
            ]
        ),
        "ir_model": [
            {"id": n, "model": model, "name": name}
            for n, (model, name) in enumerate(
                {
                    "project.task": '{"es_ES": "", "en_US": "Task"}',
                    "project_task": '{"es_ES": null, "en_US": "Twin"}',
                    "res.partner": '{"es_ES": "Cortado", "en_US"',
                    "Abstract": None,
                    "search.log": '{"es_ES": "Sobra"}}',
                    "ir.model": '{"fr_FR": "Mod\\u00e8le"}',
                }.items()
            )
        ],
        "ir_model_data": [
            {
                "id": n,
                "module": pick("base", "sale", "gone"),
                "name": f"record_{n}",
                "model": pick("ir.model", "project.task", "Project.Task"),
                "res_id": pick(None, 0, 1, 2, 777),
            }
            for n in range(40)
        ],
        "ir_module_module": [
            {"name": "base", "state": "installed"},
            {"name": "sale", "state": None},
        ],
        "assignee_change": with_duplicates(
            [
                {
                    "change_id": n,
                    "change_kind": pick("upsert", "delete"),
                    "task_id": pick(777, *ids[:30]),
                    "user_id": pick(None, 1, 2, 4),
                }
                for n in range(150)
            ]
        ),
    }
