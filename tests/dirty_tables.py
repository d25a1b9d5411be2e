"""Generate small input tables with far more data quality issues than the sample data.

All of the data, including the corrupted text, is synthetic.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import make_arrow_table, month

PRODUCTS = ("Total", "Alto", "alto", "Zé_2", "𝒳 9", "Ａ")
LINES = ("Total", "L|1", "x.y `z`", "")
REGIONS = ("Total", "North", "NORTH", "North ", "total")
MALFORMED_IDS = (
    "Alto",
    "Alto||L|1",
    "Alto||L|1||North||extra",
    "",
    "||",
    "Alto|||L|1||North",
)
EDGE_CASE_AMOUNTS = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -250.5, 1e12)
RAW_VALUE_STRINGS = (
    *(
        None,
        "",
        "  ",
        "NA",
        " NA ",
        "na",
        "Inf",
        "NaN",
        "1e999",
        "1e-999",
        "1,200.50",
        "(40.00)",
    ),
    *(
        "12d",
        "12f",
        "0x1p3",
        "٣",
        "1_000",
        "+.5",
        "5.",
        ".",
        "-7E+2",
        " 8.25 ",
        "\t9",
        "9\n",
        "1e",
    ),
)
RAW_DATE_STRINGS = (
    *(
        None,
        "",
        "2021-02-29",
        "2020-02-29",
        "2021-8-01",
        "2021-08",
        "01/08/2021",
        " 2021-07-15 ",
    ),
    *("2021-07-01T00", "2021-07-01\n", "2021-13-01", "0000-01-01", "+2021-07-01"),
)
MISTYPED_DATES = (date(21, 8, 1), date(202, 8, 1), date(9999, 12, 31))
RUN_TIMES = [datetime(2021, 7, day, 3, 0, 7) for day in (6, 8, 12)]


def write_dirty_tables(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    nodes = rng.sample(list(product(PRODUCTS, LINES, REGIONS)), 45)
    series_ids = ["||".join(node) for node in nodes] + list(MALFORMED_IDS)
    tables = {
        "observations": _generate_observations(
            rng, series_ids, lambda t: month(t), last=90
        ),
        "weekly_observations": _generate_observations(
            rng,
            series_ids[::4],
            lambda t: date(2018, 12, 3) + timedelta(weeks=t),
            last=125,
        ),
        "staged_observations": _generate_staging_rows(rng, series_ids),
        "value_corrections": _generate_corrections(rng),
        "stored_forecasts": _generate_stored_forecasts(rng, nodes[:25]),
        "series_outcomes": _generate_outcomes(rng, series_ids),
        "forecast_runs": [
            (7, *RUN_TIMES[:2]),
            (9, RUN_TIMES[2], None),
            (8, RUN_TIMES[2], None),
        ],
        **_generate_order_tables(rng),
    }
    tables["weekly_history"] = list(tables["weekly_observations"])
    for i, day in enumerate(MISTYPED_DATES):
        series_id = f"Alto||typo {i}||North"
        tables["observations"].append(
            (series_id, "devices", day, "Sell-Thru", 7.0, RUN_TIMES[0])
        )
        staged_fields = (
            "devices",
            day.isoformat(),
            series_id,
            "Sell-Thru",
            "8",
            RUN_TIMES[1],
        )
        tables["staged_observations"].append((1000 + i, *staged_fields))
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")


def _maybe_replace(
    rng: random.Random, value, replacements=(None,), share: float = 0.03
):
    return rng.choice(replacements) if rng.random() < share else value


def _random_amount(rng: random.Random) -> float | None:
    return _maybe_replace(rng, rng.randrange(1, 4000) / 4, EDGE_CASE_AMOUNTS, 0.08)


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _generate_observations(
    rng: random.Random, series_ids: list[str], period_start, last: int
) -> list[tuple]:
    features = (
        "Sell-Thru",
        "Covid",
        "Ünits",
        "prelaunch",
        "sell-thru",
        "Launch A",
        "RivalLaunch",
    )
    rows = []
    for series_id in series_ids:
        length = rng.choice((1, 2, 4, 12, 13, 24, 25, 71, 72, last))
        end = last - rng.choice((0, 0, 7))
        for feature in features:
            if rng.random() < (0.08 if feature == "Sell-Thru" else 0.5):
                continue
            extra_periods = 0 if feature == "Sell-Thru" else rng.randint(-3, 9)
            for t in range(end - length + 1 - extra_periods, end + 1 + extra_periods):
                for _ in range(rng.choices((0, 1, 2, 3), (1, 12, 2, 1))[0]):
                    value = (
                        _random_amount(rng)
                        if "Launch" not in feature or rng.random() < 0.15
                        else 0.0
                    )
                    day = period_start(t) + timedelta(_maybe_replace(rng, 0, (1, 6)))
                    keys = (
                        series_id,
                        _maybe_replace(rng, "devices", ("Devices",)),
                        day,
                        feature,
                    )
                    delay = timedelta(rng.choice((20, 58, 62)))
                    loaded_at = (
                        datetime.combine(period_start(t), datetime.min.time()) + delay
                    )
                    keys = (_maybe_replace(rng, key, share=0.01) for key in keys)
                    rows.append((*keys, value, loaded_at))
    for t, value in enumerate((5.0, -5.0)):
        rows.append(
            (
                "cancels||out||North",
                "devices",
                period_start(t),
                "Sell-Thru",
                value,
                RUN_TIMES[0],
            )
        )
    return _add_duplicates(rng, rows)


def _generate_staging_rows(rng: random.Random, series_ids: list[str]) -> list[tuple]:
    blanks = (None, "", "  ", "\t")
    rows = [
        (
            staged_id,
            _maybe_replace(rng, "devices", (*blanks, "other"), 0.1),
            _maybe_replace(
                rng, month(rng.randint(88, 91)).isoformat(), RAW_DATE_STRINGS, 0.3
            ),
            _maybe_replace(rng, rng.choice(series_ids), blanks),
            _maybe_replace(rng, "Sell-Thru", blanks),
            _maybe_replace(rng, str(staged_id), RAW_VALUE_STRINGS, 0.5),
            datetime(2021, rng.randint(5, 9), 21),
        )
        for staged_id in range(600)
    ]
    return _add_duplicates(rng, rows)


def _generate_corrections(rng: random.Random) -> list[tuple]:
    return [
        (
            correction_id,
            rng.choice(("Covid", "covid", "Sell-Thru")),
            month(rng.randint(80, 88)) + timedelta(rng.choice((0, 14))),
            rng.choice(EDGE_CASE_AMOUNTS),
            rng.choice(RUN_TIMES),
        )
        for correction_id in range(60)
    ]


def _generate_stored_forecasts(rng: random.Random, nodes: list[tuple]) -> list[tuple]:
    methods = ("arima", "ets", "Ets", "ensembleCombo", "ensemblecombo")
    incomplete_nodes = [
        ("Alto", None, None),
        ("Alto", "", None),
        ("Total", None, "North"),
    ]
    rows = []
    for node in nodes + incomplete_nodes:
        actuals = [_random_amount(rng) for _ in range(100)]
        for run_start in rng.sample(RUN_TIMES, rng.choice((1, 1, 2, 3))):
            for method in rng.sample(methods, rng.randint(1, 3)):
                is_best = rng.choice((0, 1, 1, None))
                matches_actuals = rng.random() < 0.15
                for horizon, t, coverage in product(
                    (1, 2, 5), range(76, 93), (0.8, 0.95)
                ):
                    for _ in range(rng.choices((0, 1, 2), (1, 25, 2))[0]):
                        forecast = (
                            actuals[t] if matches_actuals else _random_amount(rng)
                        )
                        point = (
                            month(t),
                            horizon,
                            _maybe_replace(rng, actuals[t]),
                            forecast,
                        )
                        metadata = (method, is_best, _maybe_replace(rng, coverage))
                        rows.append(
                            (*node, *point, *metadata, run_start, run_start, run_start)
                        )
    return rows


def _generate_outcomes(rng: random.Random, series_ids: list[str]) -> list[tuple]:
    horizons = (None, "NA", " 3", "007", "-1", "3.0", "1234567890", "4\n", "٣")
    messages = (
        None,
        "",
        " only 7 points ",
        "only 12 points",
        "Only 3 points",
        "ü\n" * 900,
    )
    rows = []
    for series_id, run_id in product(series_ids, (7, 8, 9, 10)):
        for minute in rng.sample(
            (0, 0.25, 0.5, 9.99, 10, 1500, 4000), rng.randint(0, 3)
        ):
            points = [
                (
                    _maybe_replace(rng, month(91), (None, date(1900, 1, 1)), 0.1),
                    _maybe_replace(rng, "2", horizons, 0.3),
                    *(
                        _random_amount(rng),
                        _random_amount(rng),
                        _maybe_replace(rng, "ets"),
                        _maybe_replace(rng, 1),
                    ),
                    rng.choice((0.8, 0.8, 0.95, None)),
                )
                for _ in range(rng.randint(0, 4))
            ]
            forecasts = [
                _maybe_replace(rng, point, share=0.1) for point in points + points[:1]
            ]
            attempt = (
                series_id,
                run_id,
                datetime(2021, 8, 5, 23, 50) + timedelta(minutes=minute),
            )
            failure = (rng.choice((None, "FitModel")), rng.choice(messages))
            failed = rng.random() < 0.4
            route = rng.choice(("avg", "ml"))
            rows.append(
                (
                    *attempt,
                    failed,
                    route,
                    *failure,
                    _maybe_replace(rng, forecasts, share=0.2),
                )
            )
    return _add_duplicates(rng, rows)


def _generate_order_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_foreign_key(n_rows: int) -> int | None:
        return _maybe_replace(rng, rng.randrange(n_rows + 1))

    months = (1, 2, 5, 6, 7, 10)
    order_dates = [
        datetime(1999, rng.choice(months), rng.randint(1, 28), 23) for _ in range(60)
    ]
    line_items = [
        (
            rng.randrange(61),
            random_foreign_key(12),
            _random_amount(rng),
            _maybe_replace(rng, 0.25),
        )
        for _ in range(300)
    ]
    return {
        "lineitem": _add_duplicates(rng, line_items),
        "orders": [
            (i, random_foreign_key(20), _maybe_replace(rng, day))
            for i, day in enumerate(order_dates)
        ],
        "part": [
            (i, rng.choice((*LINES, None)), rng.choice(PRODUCTS)) for i in range(12)
        ],
        "customer": [
            (i, random_foreign_key(8), (*LINES, "a||b", None)[i % 6]) for i in range(20)
        ],
        "nation": [(i, i % 4, (*REGIONS, None)[i % 6]) for i in range(8)],
        "region": list(enumerate(("North", "NORTH", "Total", None))),
    }
