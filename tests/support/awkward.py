"""A complete set of input tables in which nearly every market is an edge case.

All data is synthetic, including the email addresses and malformed CSV lines.
"""

import math
import random
from itertools import count, product

from tests.support.made_up import correction, day, make_fact, make_timestamp, to_money

SUBSCRIPTION_TYPES = (-1, 1, 2, 3, 6, 4)
UNREGISTERED_MARKET_ID = 404

# One line per kind of parsing failure.
MALFORMED_LINES = (
    "1,2023-09-01,3,5.00",
    "1,2023-09-01,3,5.00,true,",
    "no commas",
    "\t",
    "," * 30_000,
    "1,2023-02-30,3,5.00,true",
    "1,2023-9-01,3,5.00,true",
    "1,0000-01-01,3,5.00,true",
    "1,2023-09-01 00:00:01,3,5.00,true",
    "1,\t2023-09-01,3,5.00,true",
    '1,"2023-09-01",3,5.00,true',
    "1,report_date,x,y,z",
    "1,2023-09-01,3.5,oops,maybe",
    "1,2023-09-01,1234567890,5.00,true",
    "1,2023-09-01,\N{ARABIC-INDIC DIGIT THREE},5.00,true",
    "1,2023-09-01,3,5.001,true",
    "1,2023-09-01,3,5.,true",
    "1,2023-09-01,3,+5,true",
    "1,2023-09-01,3,1e3,true",
    "1,2023-09-01,3,nan,true",
    "1,2023-09-01,3,12345678901234567,true",
    "1,2023-09-01,3,5\0,true",
    "1,2023-09-01,3,5.00,yes",
    "1,2023-09-01,3,5.00,true\N{LINE SEPARATOR}",
    "1,2023-09-01,3,5.00,true" + chr(0xFFFF),
    "1,2023-09-01,3,5.00," + "x" * 20_000,
)
SKIPPED_LINES = (
    "",
    "   ",
    "\N{ZERO WIDTH NO-BREAK SPACE},REPORT_DATE,IN_SUBSCRIPTION_TYPE,REVENUE,IS_CODE6_ENABLED",
    "cut off, REPORT_DATE ",
    ",REPORT_DATE,and,more,than,five,fields",
)
VALID_EDGE_CASE_LINES = (
    ",,,,",
    '"un\0quoted, NaN ,NULL,  ,',
    "\0" + chr(0xFFFF) + ",2023-09-02,-0,-0.00,0",
    "#7, 2023-09-02 00:00:00 , -1.0 , -007.5 , tRuE ",
    "\\,2023-09-03,999999999,9999999999999999.99,FALSE",
    "8,1500-02-28,1,1,1",
)


def tables() -> dict[str, list[dict]]:
    rng = random.Random(11)
    facts = _make_facts(rng)
    market_ids = sorted({row["market_id"] for row in facts})
    return {
        "offer_revenue": facts,
        "revenue_csv_lines": _make_csv_lines(facts),
        "revenue_corrections": _make_corrections(rng, facts),
        "forecast_requests": _make_requests(rng, [*market_ids, UNREGISTERED_MARKET_ID]),
        "issued_forecasts": _make_issued_forecasts(
            rng, [*market_ids, UNREGISTERED_MARKET_ID]
        ),
        "markets": _make_market_registry(market_ids),
        "recipients": _make_recipients([*market_ids, None, UNREGISTERED_MARKET_ID]),
    }


def _make_market_facts(
    rng,
    market_id,
    offsets,
    types=SUBSCRIPTION_TYPES,
    level=150_000.0,
    noise=0.3,
    flagged=0.3,
):
    rows = []
    for offset in offsets:
        flag = rng.random() < flagged
        daily_factor = 1 + noise * (
            math.sin(market_id + offset * 2 * math.pi / 7) + flag
        )
        for type_code in types:
            revenue = level * daily_factor * (1 + noise * rng.uniform(-1, 1))
            rows.append(
                make_fact(market_id, offset, revenue, flag, subscription_type=type_code)
            )
    return rows


def _override_values(rows, offset, types=None, **overrides):
    def is_target_row(row):
        matches_type = not types or row["subscription_type"] in types
        return matches_type and row["report_date"] == day(offset)

    return [{**row, **overrides} if is_target_row(row) else row for row in rows]


def _add_dirty_rows(rng, rows):
    for row in rows:
        for column in ("report_date", "subscription_type", "revenue", "flag"):
            if rng.random() < 0.03:
                row[column] = None
        if rng.random() < 0.1:
            row["flag"] = rng.random() < 0.5
        if rng.random() < 0.15:
            row["loaded_at"] = make_timestamp(
                rng.randint(-80, 50), rng.choice([0, 6, 11.3, 23.999])
            )
    return rows + rng.choices(rows, k=40) + rows[:1] * 300


def _make_facts(rng):
    long_range = range(-70, 45)
    short_range = range(-35, 32)
    sparse_offsets = [
        offset for offset in range(-110, 75) if offset != 0 and rng.random() < 0.7
    ]
    facts_per_market = [
        _add_dirty_rows(
            rng,
            _make_market_facts(
                rng,
                1,
                long_range,
                (*SUBSCRIPTION_TYPES * 3, 0, 10, 99, -5),
                level=40_000,
            ),
        ),
        _make_market_facts(rng, -2, long_range, level=60_000),
        _make_market_facts(rng, 2**40, sparse_offsets),
        # Exactly the minimum history and plan length, then one day short of each.
        _make_market_facts(rng, 3, range(-31, 31), SUBSCRIPTION_TYPES * 2),
        _make_market_facts(rng, 4, range(-30, 31), [3]),
        _make_market_facts(rng, 5, range(-31, 30), [3]),
        # Exactly 300 rows of history, and 299.
        _make_market_facts(rng, 6, range(-50, 44)),
        _make_market_facts(rng, 7, range(-50, 44))[1:],
        # A null flag just inside the context window, just outside it, and in the plan.
        _override_values(_make_market_facts(rng, 8, short_range, [6]), -31, flag=None),
        _override_values(
            _make_market_facts(rng, 9, range(-100, 31), [6]), -32, flag=None
        ),
        _override_values(_make_market_facts(rng, 10, short_range, [6]), 30, flag=None),
        _override_values(
            _make_market_facts(rng, 11, range(-52, 31)), -1, [3], flag=None
        ),
        # Constant, zero, negative, very large and null revenue.
        _make_market_facts(rng, 12, long_range, level=100_000.07, noise=0, flagged=0),
        _make_market_facts(rng, 13, range(-65, 31), [1, 2], level=0),
        _make_market_facts(rng, 14, short_range, [1, 3], level=-50_000),
        _make_market_facts(rng, 15, short_range, [3] * 12, level=5e15),
        _override_values(
            _make_market_facts(rng, 16, short_range, [3]), 0, revenue=None
        ),
        # Late-arriving data: the latest day loads exactly at run time, or all history loads long after.
        _override_values(
            _make_market_facts(rng, 17, short_range, [3]),
            -1,
            loaded_at=make_timestamp(0, 6),
            flag=None,
        ),
        [
            {**row, "loaded_at": make_timestamp(9)}
            for row in _make_market_facts(rng, 18, short_range, [3])
        ],
        # No history, no future dates, a single day, null dates and a type with no segment.
        _make_market_facts(rng, 19, range(0, 40), [3]),
        _make_market_facts(rng, 20, range(-200, -160), [3, 6]),
        _make_market_facts(rng, 21, [-3], [3]),
        [
            make_fact(22, None, 5, True),
            make_fact(22, None, None, None, subscription_type=None),
        ],
        _make_market_facts(rng, 23, range(-60, 31), (1, 2, 3, 6, 4, 0)),
    ]
    rows = [row for market_facts in facts_per_market for row in market_facts]
    rng.shuffle(rows)
    return rows


def _make_csv_lines(facts):
    def to_csv_lines(market_id):
        columns = ("row_seq", "report_date", "subscription_type", "revenue", "flag")
        rows = [row for row in facts if row["market_id"] == market_id]
        return [
            ",".join("" if row[c] is None else str(row[c]) for c in columns)
            for row in rows
        ]

    lines_by_market = {
        3: [*SKIPPED_LINES, *to_csv_lines(3), *VALID_EDGE_CASE_LINES],
        4: to_csv_lines(4),
        9: [*SKIPPED_LINES, *MALFORMED_LINES, *to_csv_lines(9), *MALFORMED_LINES[:3]],
        14: to_csv_lines(14) * 2,
        16: to_csv_lines(16),
        22: SKIPPED_LINES,
    }
    line_ids = count(-5_000_000, 90_001)
    return [
        {
            "line_id": next(line_ids),
            "market_id": market_id,
            "file_name": "aA"[i % 2],
            "line_text": text,
        }
        for market_id, lines in lines_by_market.items()
        for i, text in enumerate(lines)
    ]


def _make_corrections(rng, facts):
    correction_ids = count()
    rows = []
    for row in rng.sample([row for row in facts if row["market_id"] in (1, -2, 6)], 40):
        for _ in range(rng.randint(1, 4)):
            overrides = rng.choice(
                [
                    {},
                    {"is_delete": True, "market_id": 12},
                    {"revenue": to_money(rng.uniform(0, 2e6))},
                    {"revenue": None, "flag": None},
                    {"report_date": rng.choice([None, day(-2), day(300)])},
                    {"market_id": rng.choice([7, 500])},
                ]
            )
            rows.append(
                correction(
                    next(correction_ids), row, rng.choice([-9000, 1, 1, 2]), **overrides
                )
            )
    last_plan_row = next(
        row for row in facts if (row["market_id"], row["report_date"]) == (9, day(30))
    )
    new_row = make_fact(4, -31, 70_000)
    rows += [
        # Market 9 loses its last plan day; market 4 gains its 31st day from an upsert that supersedes a delete.
        correction(next(correction_ids), last_plan_row, 1, is_delete=True),
        correction(next(correction_ids), new_row, 2),
        correction(next(correction_ids), new_row, 1, is_delete=True),
        correction(next(correction_ids), make_fact(5, -1, 1), 1, is_delete=True),
    ]
    rows += rng.choices(rows, k=15)
    rng.shuffle(rows)
    return rows


def _make_requests(rng, market_ids):
    def make_plan(n_days):
        return {
            "n_days": n_days,
            "planned_flags": [rng.random() < 0.4 for _ in range(max(n_days, 0))],
        }

    requests = [
        {
            "market_id": market_id,
            "forecaster": forecaster,
            "as_of": day(offset),
            **make_plan(n_days),
        }
        for market_id, forecaster, offset in product(
            market_ids, ["total", "segmented"], [-20, 0, 400]
        )
        for n_days in [rng.choice([1, 2, 6, 7, 31, 44])]
    ]
    invalid_overrides = [
        {"forecaster": None},
        {"forecaster": "Total"},
        {"forecaster": "segmented "},
        {"as_of": None},
        make_plan(0),
        make_plan(45),
        make_plan(-1),
        {"n_days": 2**31 - 1},
        {"n_days": None},
        {"planned_flags": None},
        {"planned_flags": []},
        {"n_days": None, "planned_flags": None},
        {"planned_flags": [True, None, False]},
    ]
    for forecaster, overrides in product(["total", "segmented"], invalid_overrides):
        requests.append(
            {
                "market_id": -2,
                "forecaster": forecaster,
                "as_of": day(0),
                **make_plan(3),
                **overrides,
            }
        )
    rows = [
        {"request_id": i, "requested_at": make_timestamp(0), **request}
        for i, request in enumerate(requests)
    ]
    return rows + rng.choices(rows, k=20)


def _make_issued_forecasts(rng, market_ids):
    def make_predictions():
        length = rng.choice([None, 0, 1, 3, 31, 31, 31, 31, 50])
        edge_values = [
            None,
            math.nan,
            math.inf,
            -math.inf,
            0.0,
            -4e5,
            2_675_000.0,
            125_000.0,
            -1000.0,
        ]
        typical_values = [2e5, 6e5, 1e6, 1.4e6]
        return length and [
            rng.choice(edge_values if rng.random() < 0.12 else typical_values)
            for _ in range(length)
        ]

    runs = [
        {
            "market_id": market_id,
            "as_of": day(offset),
            "model_name": rng.choice(["old", "Old", "older"]),
            "issued_at": make_timestamp(offset, rng.choice([5, 5, 90])),
            "predictions": [] if (values := make_predictions()) == 0 else values,
        }
        for market_id, offset in product(market_ids, [-77, -21, -14, -7, 0])
        for _ in range(rng.randint(0, 3))
    ]
    rng.shuffle(runs)
    return [{"run_id": run_id, **run} for run_id, run in enumerate(runs)]


def _make_market_registry(market_ids):
    territories = ["North", "North", "North", "North", "north ", None, "unknown", "all"]
    return [
        {
            "market_id": market_id,
            "market_name": f" Marché {i % 5}",
            "territory": territories[i % 8],
        }
        for i, market_id in enumerate(market_ids[1:])
    ]


def _make_recipients(market_ids):
    emails = [
        "a@test.example",
        "a@test.example",
        " A@TEST.example",
        "\t",
        "",
        "  ",
        None,
    ]
    return [
        {"recipient_id": recipient_id, "market_id": market_id, "email": email}
        for recipient_id, (market_id, email) in enumerate(product(market_ids, emails))
    ]
