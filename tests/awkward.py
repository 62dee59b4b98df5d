"""Synthetic source rows, drawn from small value pools so that ties, duplicates and boundary values are common.

The malformed JSON payloads are intentional.
"""

import json
import random

from tests.rows import (
    parse_ts,
    make_courier,
    make_event,
    make_item,
    make_order,
    record,
    make_restaurant,
    make_user,
)

OVERLONG_TEXT = "x" * 101
UPDATE_TIMESTAMPS = [
    "2021-12-31 23:59:59",
    "2022-01-01 00:00:00",
    "2023-12-31 23:59:59.999999",
    "2024-02-01 00:00:00",
    "2024-02-29 08:00:00.000001",
    "2024-03-10 02:30:00",
    "2024-03-15 18:59:59.999999",
    "2024-03-15 19:00:00",
    "2024-03-15 19:00:00.000001",
    "2024-03-20 10:00:00",
    "2024-04-02 10:00:00.5",
]
PARSEABLE_TIMESTAMPS = [
    *UPDATE_TIMESTAMPS[2:],
    "2024-03-10T02:30:00",
    "2024-03-12 19:00:00",
    "2024-01-31 23:59:59.9",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00",
    "2024-03-01 10:00:00Z",
    "2024-03-01 10:00:00\n",
    "2024-03-01 10:00:00.1234567",
    "1970-01-01 00:00:00",
    "2022-01-01 00:00:00",
    "2099-12-31 00:00:00",
    "2500-01-01 00:00:00",
]
NAMES = ["Ann", "Ann", "ann", "Ann ", "Bo", "", 'É "q" \\ \n\t😀', "E\u0301"]
MALFORMED_PAYLOADS = [
    "",
    "null",
    "[]",
    '[{"_id": "c1"}]',
    '{"_id": "c1"',
    '{"_id": "c1"} x',
    "{'_id': 'c1'}",
    '{"_id": "c1"}{}',
]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate random edge-case rows that satisfy only the data contracts of the source tables."""
    rng = random.Random(seed)

    def pick(common, rare):
        return rng.choice(rare if rng.random() < 0.12 else common)

    def make_versions(keys, make_row):
        rows = [
            make_row(key, update_ts)
            for key in keys
            for update_ts in rng.sample(UPDATE_TIMESTAMPS, rng.randint(1, 5))
        ]
        return rng.sample(rows, len(rows)) + rng.sample(rows, len(rows) // 8)

    def make_payload(fields):
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() > 0.02
        }
        return (
            rng.choice(MALFORMED_PAYLOADS)
            if rng.random() < 0.04
            else json.dumps(sampled_fields, ensure_ascii=rng.random() < 0.5)
        )

    user_ids = ["u1", "U1", "u1 ", "", OVERLONG_TEXT, *(f"u{i}" for i in range(2, 9))]
    restaurant_ids = ["r1", "r2", "r3", "r4", "r5", "r6", "", OVERLONG_TEXT]
    courier_ids = ["c1", "c2", "c3", "", "77"]
    product_ids = ["p1", "p2", "p3", "", "5"]
    order_ids = [*(f"o{i}" for i in range(260)), "", "😀", "\uffff", OVERLONG_TEXT]
    order_timestamps = {key: rng.choice(PARSEABLE_TIMESTAMPS) for key in order_ids}
    restaurant_by_order = {key: rng.choice(restaurant_ids) for key in order_ids}

    def random_item():
        price = pick(
            [100, 100, "100.004", "100.005", 2500],
            [None, "-0.004", "-0.005", "999999999999.994", 10**12],
        )
        quantity = pick([1, 2, "1.5"], [None, 0, "-0.4", "-0.5"])
        return pick(
            [
                make_item(
                    pick(product_ids, [None]),
                    price,
                    quantity,
                    pick(["Soup"], ["soup", None]),
                )
            ],
            [None],
        )

    def random_order(order_id, update_ts):
        return make_order(
            order_id,
            pick([[random_item() for _ in range(rng.randint(1, 4))]], [None, []]),
            pick(
                [order_timestamps[order_id]],
                PARSEABLE_TIMESTAMPS + EDGE_CASE_TIMESTAMPS,
            ),
            update_ts,
            pick(["CLOSED"] * 4 + ["CANCELLED", "OPEN"], [None, "closed", "CLOSED "]),
            restaurant=pick(
                [restaurant_by_order[order_id]], [None, "nowhere", *restaurant_ids]
            ),
            order_user=pick(
                [{"id": rng.choice(user_ids)}], [None, {"id": None}, {"id": "nobody"}]
            ),
            statuses=pick(
                [[{"status": "OPEN", "status_ts": parse_ts(update_ts)}]], [None, [None]]
            ),
            note=pick([None], NAMES),
        )

    def random_event(event_id):
        order_id = rng.choice(order_ids)
        amounts = [0, 1.005, "2.5", 0.004996, 95], [
            None,
            -0.004,
            -0.005,
            "n/a",
            True,
            1e12,
            10**15,
            [1],
        ]
        payments = [
            {
                "product_id": pick(product_ids, [None, 5]),
                "bonus_payment": pick(*amounts),
                "bonus_grant": pick(*amounts),
            }
            for _ in range(rng.randint(1, 6))
        ]
        fields = {
            "order_id": pick([order_id], [None, "unknown", order_id]),
            "order_date": pick(
                [order_timestamps[order_id]], [None, *PARSEABLE_TIMESTAMPS]
            ),
            "product_payments": pick(
                [payments], [None, "none", {}, [7, None, *payments]]
            ),
        }
        event_ts = UPDATE_TIMESTAMPS[
            min(max(event_id // 55 + pick([0], [-2]), 0), len(UPDATE_TIMESTAMPS) - 1)
        ]
        return make_event(
            event_id,
            make_payload(fields),
            pick(["bonus_transaction"], ["BONUS_TRANSACTION", ""]),
            event_ts,
        )

    def random_delivery(seq):
        order_index = rng.randrange(len(order_ids))
        order_id = pick([order_ids[order_index]], order_ids)
        fields = {
            "delivery_id": pick(
                [f"d{order_index}"], [None, "", OVERLONG_TEXT, 12, order_id]
            ),
            "order_id": pick([order_id], [None, "unknown", order_id]),
            "courier_id": pick(courier_ids, [None, "stranger", 77]),
            "order_ts": pick(
                [order_timestamps[order_id]],
                PARSEABLE_TIMESTAMPS + EDGE_CASE_TIMESTAMPS[:-2],
            ),
            "delivery_ts": pick(PARSEABLE_TIMESTAMPS, EDGE_CASE_TIMESTAMPS),
            "rate": pick(
                [5, 5, 4, "5", 4.895],
                [None, 0, 1, 10, 99.994, 99.995, -100, "n/a", False],
            ),
            "tip_sum": pick(
                [0, 10.1, "2.675"],
                [None, -0.004, -0.005, "", 999999999999.99, 10**12, -(10**13)],
            ),
        }
        return record(seq, make_payload(fields), UPDATE_TIMESTAMPS[2 + seq // 70])

    return {
        "order_docs": make_versions(order_ids, random_order),
        "restaurant_docs": make_versions(
            restaurant_ids,
            lambda key, ts: make_restaurant(
                key, pick(NAMES, [None, OVERLONG_TEXT]), ts
            ),
        ),
        "user_docs": make_versions(
            user_ids,
            lambda key, ts: make_user(
                key, pick(NAMES, [None]), pick(["a", "A"], [None]), ts
            ),
        ),
        "bonus_outbox": [random_event(event_id) for event_id in range(-10, 600)],
        "bonus_users": [
            {"id": i, "order_user_id": rng.choice([*user_ids, "nobody"])}
            for i in range(-2, 20)
        ],
        "courier_feed": [
            make_courier(
                seq,
                pick(courier_ids, [None, OVERLONG_TEXT, 77]),
                pick(NAMES, [None, OVERLONG_TEXT]),
                UPDATE_TIMESTAMPS[2 + seq // 8],
            )
            for seq in range(64)
        ]
        + [
            record(64 + i, payload, UPDATE_TIMESTAMPS[-1])
            for i, payload in enumerate(MALFORMED_PAYLOADS)
        ],
        "delivery_feed": [random_delivery(seq) for seq in range(620)],
    }
