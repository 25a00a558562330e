"""Small shop datasets for tests. All rows are synthetic, including the deliberately malformed ones."""

from datetime import datetime, timedelta
from random import Random

from tests.helpers import at

# One purchase at or near each cutoff. The last row is the latest, so it anchors the one-year and three-month windows.
BOUNDARY_PURCHASES = [
    (at("2013-06-25 02:13:26"), 3, "p1"),  # one second before the trailing year starts
    (at("2013-06-25 02:13:27"), 4, "p7"),  # exactly one year old: counts as recent
    (
        at("2014-03-25 02:13:27"),
        2,
        "p2",
    ),  # exactly three months old: not active, but in pool Q
    (at("2014-04-01 10:00:00"), 0, "p1"),
    (at("2014-04-02 09:00:00"), 1, "p1"),
    (
        at("2014-04-02 09:00:00"),
        1,
        "p1",
    ),  # exact duplicates count once towards active status
    (at("2014-05-01 10:00:00"), 0, "p2"),
    (at("2014-05-15 00:00:00"), 2, "p5"),  # exactly at the main split: in the test set
    (at("2014-05-20 08:00:00"), 4, "p2"),
    (
        at("2014-06-02 12:00:00"),
        5,
        "p1",
    ),  # three products with the same timestamp count as three purchases
    (at("2014-06-02 12:00:00"), 5, "p2"),
    (at("2014-06-02 12:00:00"), 5, "p8"),
    (
        at("2014-06-18 00:00:00"),
        2,
        "p6",
    ),  # exactly at the start of pool W's window: excluded
    (at("2014-06-19 08:00:00"), 4, "p9"),
    (at("2014-06-20 09:00:00"), 1, "p4"),
    (at("2014-06-25 02:13:27"), 0, "p3"),
]

HEAVY_BUYER = 999
PREFERENCE_GROUPS = "ABCD"


def make_preference_group_purchases() -> list[tuple]:
    """Generate purchases for four groups of 60 users, each limited to its own 14 products, and a heavy buyer across all groups.

    A user's group is their ID modulo 4, and a product's group is its first letter. Each group member buys six products
    in March, two more in April and two more in late May.
    """
    rng = Random(7)
    times = [at("2014-03-27")] * 6 + [at("2014-04-10")] * 2 + [at("2014-05-20")] * 2
    rows = [(at("2012-01-01"), 5000, "A0")]
    for user_id in range(240):
        products = rng.sample(
            [f"{PREFERENCE_GROUPS[user_id % 4]}{i}" for i in range(14)], len(times)
        )
        rows += [
            (time + rng.randrange(86400), user_id, product)
            for time, product in zip(times, products)
        ]
    return rows + [
        (rng.choice(times), HEAVY_BUYER, f"{rng.choice(PREFERENCE_GROUPS)}0")
        for _ in range(400)
    ]


# The last two values sort differently by code point than by UTF-16 code unit.
EDGE_CASE_PRODUCTS = [
    "",
    " ",
    "-",
    "-X",
    "a",
    "AB1-X ",
    "ab1-x",
    'T"V,5-X',
    "É-É-É",
    "É-X",
    "L" * 2000,
    "Ｚ9-X",
    "🎁9-X",
]
EDGE_CASE_USERS = [0, -1, 2**63 - 1, -(2**63), 2**40]
EDGE_CASE_TIMES = [
    0,
    *map(
        at,
        [
            "2014-01-01",
            "2014-03-25",
            "2014-05-15",
            "2014-06-01",
            "2014-06-05",
            "2014-06-18",
        ],
    ),
]
LOG_END_TIME = at("2014-06-25 19:00:00")

# Synthetic input: valid lines first, then deliberately malformed ones.
EDGE_CASE_LOG_LINES = [
    *(
        "1;2;p",
        "1;2;p",
        "1;-2;p\r",
        "9999999999;999999999999999999; ",
        '0;007;"p',
        "1;2;p\u2028",
        "1;2;\u0085",
    ),
    *(
        "",
        "\r",
        ";;",
        "time;user;product",
        "1;2",
        "1;2;p;",
        "1,2,p",
        "1;2;",
        "1;2;\r",
        " 1;2;p",
        "1; 2;p",
        "1;+2;p",
    ),
    *(
        "12345678901;2;p",
        "-1;2;p",
        "1.5;2;p",
        "١;2;p",
        "1\u2028;2;p",
        "1;1234567890123456789;p",
        "1;-;p",
    ),
]
EDGE_CASE_RATING_LINES = [
    *("1,2,1", "1,2,1", "-1,-2,1.0\r", "999999999999999999,0,123456789.125", "1,2,0"),
    *(
        "",
        "user,item,rating",
        "1,2",
        "1,2,1,",
        "1,2,nan",
        "1,2,1.",
        "1,2,.5",
        "1,2,-1",
        "1,2,1e3",
        "1,2,1234567890",
    ),
    *("1, 2,1", ",2,1", "1,2,1\u0085"),
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all input tables with nulls, duplicates, ties, extreme IDs, and skew on one user and one product."""
    rng = Random(13)
    products = EDGE_CASE_PRODUCTS + [
        f"{family}{i}SER-X" for family in ("AB", "CD", "EF") for i in range(12)
    ]
    users = EDGE_CASE_USERS + list(range(1, 150))

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.03 else value

    def make_purchase(time: int, user_id: int | None = None) -> tuple:
        product = "AB0SER-X" if rng.random() < 0.3 else rng.choice(products)
        return tuple(
            map(
                maybe_null,
                (time, rng.choice(users) if user_id is None else user_id, product),
            )
        )

    def sample_purchase_time() -> int:
        return (
            rng.choice(EDGE_CASE_TIMES)
            if rng.random() < 0.2
            else LOG_END_TIME - int(rng.expovariate(1 / 1.5e7))
        )

    def sample_sent_time() -> datetime:
        return datetime(2014, 6, 26) + timedelta(hours=rng.randrange(72))

    def sample_vector() -> list[float]:
        return [rng.randint(-2, 2) / 4 for _ in range(16)]

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    log = [make_purchase(sample_purchase_time()) for _ in range(600)] + [
        make_purchase(sample_purchase_time(), 0) for _ in range(300)
    ]
    log += [
        (LOG_END_TIME, 1, "a"),
        (0, 777, "a"),
        (at("2014-06-20"), 2, "COLD-X"),
        (at("2014-06-20"), 0, "HEAVY-X"),
    ]
    feed = []
    for feed_id in range(150):
        sent_at = sample_sent_time()
        delay = rng.choice([-60, 0, 5000, 86400, 86401, 400 * 86400])
        feed.append(
            (
                feed_id,
                sent_at,
                *make_purchase(
                    at(sent_at.isoformat()) - delay, rng.choice([None, None, 0, 888])
                ),
            )
        )
    strategies = [
        None,
        None,
        "baseline",
        "only_custom_BS",
        "",
        "Baseline",
        " baseline",
        "hybrid",
    ]
    request_users = [*users[:30], 0, 0, 0, 777, 888, 12345, None]
    candidates = [*products, None, "NEVER-SOLD"]
    ranked_lists = [None, [], [None] * 7, ["AB0SER-X"] * 6] + [
        rng.choices(candidates, k=k) for k in [3, 5, 8, 200] * 15
    ]
    shared_vector = sample_vector()
    return {
        "purchases": with_duplicates(log),
        "purchase_feed": with_duplicates(feed),
        "purchase_lines": [
            (line_id, f"file{line_id % 3}.csv", text)
            for line_id, text in enumerate(EDGE_CASE_LOG_LINES * 2)
        ],
        "rating_lines": [
            (line_id, "train.csv", text)
            for line_id, text in enumerate(EDGE_CASE_RATING_LINES)
        ],
        "rec_requests": with_duplicates(
            [
                (
                    request_id,
                    sample_sent_time(),
                    rng.choice(request_users),
                    rng.choice(strategies),
                )
                for request_id in range(150)
            ]
        ),
        "ranked_lists": [
            (
                list_id,
                rng.choice(["a", "A", None]),
                rng.choice(request_users),
                ranked_list,
            )
            for list_id, ranked_list in enumerate(ranked_lists)
        ],
        "saved_user_factors": [
            (user, [0.0] * 16 if user % 10 == 3 else sample_vector())
            for user in [*users[:90], 777, 4242]
        ],
        "saved_product_factors": [
            (product, shared_vector if i % 3 == 0 else sample_vector())
            for i, product in enumerate([*products[:40], "UNSOLD"])
        ],
    }
