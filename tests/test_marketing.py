"""Test the customer-to-fund operators against brute-force reference implementations."""

import random
from collections import defaultdict
from decimal import Decimal
from statistics import fmean

import pytest

from folioscope.operators import featured, personal, spreading
from folioscope.operators.combine import BROADCAST_LIMIT_BYTES
from tests.support import rows, make_table


@pytest.mark.parametrize("count", [1, 4])
def test_featured_targets_skip_any_number_of_existing_buyers(spark, count):
    rng = random.Random(count)
    scores = {f"c{i:03}": rng.randint(3, 9) for i in range(150)}
    ranked_uids = sorted(scores, key=lambda uid: (-scores[uid], uid))
    preferred_types = {
        uid: rng.choices(["x", "y", "z", None], k=2) for uid in [*scores, "unpushed"]
    }
    fund_types = {f"f{i}": set(rng.choices("xyzw", k=2)) for i in range(25)}
    purchases = {
        (uid, fund)
        for fund in fund_types
        for uid in ranked_uids[: rng.choice([0, 3, 20, 140, 150])]
    }
    purchases ^= {
        (rng.choice(ranked_uids), rng.choice(list(fund_types))) for _ in range(200)
    }
    expected = []
    for fund in fund_types:
        candidates = [
            uid
            for uid in ranked_uids
            if fund_types[fund] & set(preferred_types[uid])
            and (uid, fund) not in purchases
        ]
        expected += [
            (fund, rank, uid, scores[uid], len(candidates))
            for rank, uid in enumerate(candidates[:count], 1)
        ]
    targets_df = featured.featured_fund_targets(
        make_table(spark, "uid string, buy_possibility decimal(12,2)", scores.items()),
        make_table(
            spark,
            "uid string, cust_fundtype string",
            [
                (uid, fund_type)
                for uid in preferred_types
                for fund_type in preferred_types[uid]
            ],
        ),
        make_table(
            spark,
            "fund_code string, fund_type string",
            [
                (fund, fund_type)
                for fund in fund_types
                for fund_type in fund_types[fund]
            ],
        ),
        make_table(spark, "uid string, fund_code string", purchases),
        count,
    )
    assert rows(targets_df) == sorted(expected)


@pytest.mark.parametrize("broadcast_limit", [BROADCAST_LIMIT_BYTES, 200])
def test_personal_ranking_matches_brute_force_with_tied_scores(spark, broadcast_limit):
    rng = random.Random(2)
    amounts = [Decimal(text) for text in ("0.1", "0.2", "0.3", "0", "-0.3")]
    interests = {
        (f"c{rng.randrange(30)}", rng.randrange(8), rng.choice(amounts))
        for _ in range(120)
    }
    tags = [
        (rng.choice("ABCDEFGHｚ𠮷"), rng.randrange(7), rng.choice([*amounts, None]))
        for _ in range(40)
    ]
    purchases = {(f"c{rng.randrange(25)}", rng.choice("ABCDE?")) for _ in range(40)}
    match_scores = defaultdict(lambda: defaultdict(Decimal))
    for uid, position, score in interests:
        for fund, tag, weight in tags:
            if tag == position and (uid, fund) not in purchases:
                match_scores[uid][fund] += score * (weight or 0)
    expected = [
        (uid, rank, fund, float(-negated_score))
        for uid, fund_scores in match_scores.items()
        for rank, (negated_score, fund) in enumerate(
            sorted((-total, fund) for fund, total in fund_scores.items() if total > 0)[
                :3
            ],
            1,
        )
    ]
    ranking_df = personal.personal_fund_ranking(
        make_table(spark, "uid string, position int, score decimal(10,2)", interests),
        make_table(spark, "fund_code string, tag int, weight decimal(6,4)", tags),
        make_table(spark, "tag int, position int", [(tag, tag) for tag in range(8)]),
        make_table(spark, "uid string, fund_code string", purchases),
        3,
        broadcast_limit,
    )
    assert rows(ranking_df) == sorted(expected)


@pytest.mark.parametrize("broadcast_limit", [BROADCAST_LIMIT_BYTES, 0])
def test_interest_propagates_through_shared_instruments(spark, broadcast_limit):
    edges = [
        ("seed", "fund", "1"),
        ("near", "fund", "1"),
        ("near", "stock", "2"),
        ("far", "stock", "2"),
        ("same code", "stock", "1"),
    ]
    scores = initial_scores = {uid: float(uid == "seed") for uid, _, _ in edges}
    for _ in range(3):
        instrument_means = {
            edge[1:]: fmean(
                scores[other[0]] for other in edges if other[1:] == edge[1:]
            )
            for edge in edges
        }
        scores = {
            uid: (
                initial_scores[uid]
                + fmean(instrument_means[edge[1:]] for edge in edges if edge[0] == uid)
            )
            / 2
            for uid in initial_scores
        }
    propagated_df = spreading.propagate_interest(
        make_table(spark, "uid string, species_type string, code string", edges),
        make_table(spark, "uid string", [("seed",), ("unlinked seed",)]),
        3,
        broadcast_limit,
    )
    assert scores["far"] > scores["same code"] == 0
    assert rows(propagated_df) == [
        (uid, uid == "seed", pytest.approx(scores[uid])) for uid in sorted(scores)
    ]
