"""A synthetic edge-case dataset with many ties, nulls, extreme values and boundary values."""

import random
from datetime import timedelta
from itertools import product
from pathlib import Path

from tests.building import (
    at,
    body,
    coin_record,
    jan,
    post_record,
    repo_record,
    make_response,
    write_inputs,
)
from trendweave.feeds import COINS, POSTS, REPOS
from trendweave.queries.defaults import NOW

ONE_MICROSECOND = timedelta(microseconds=1)
DAYS = [jan(day) for day in (-40, -30, -1, 0, 1, 2, 8, 16, 17, 22, 23, 24, 29, 30, 31)]
TIMES = [
    at(-31),
    at(0, 6),
    at(23),
    at(23) - ONE_MICROSECOND,
    at(28, 23),
    at(30),
    at(30) - ONE_MICROSECOND,
    NOW,
    NOW + ONE_MICROSECOND,
    at(31),
]
TIMES += [NOW - timedelta(hours=24), NOW - timedelta(hours=25)]
COUNTS = [-(2**31), -1, 0, 0, 1, 2, 2, 100, 101, 200, 2**31 - 1]
PRICES = ["-1", "0", "0.00000001", "1", "1", "2.5", "999999999.9999"]
CHANGES = ["-1000.0001", "-1000", "0", "0.0001", "1.5", "1000", "999999.9999"]
TEXTS = ["", " ", "NA", "not very good AI", "Neural $BTC $btc bad", "said $e2 great"]
TEXTS += ["machine", "learning", "é nlp\r\n🚀"]
NAMES = ["me/tool", "Me/Tool", "me/other", "you/tool/x", "noslash", "/x", ""]
URLS = [
    f"https://code.example/{path}"
    for path in ("me/tool", "ME/other?x", "me/tool#a/b", "you/tool/x", "me", "")
]
TAGS = [[], ["a", "A", "b"], ["b", "c", None], ["c", "d", ""], ["é", " a"], ["e"]]


def write_awkward_inputs(folder: Path, seed: int = 0) -> Path:
    rng = random.Random(seed)

    def sample_fields(**choices):
        return {name: rng.choice([None, *values]) for name, values in choices.items()}

    def make_snapshots(ids, **choices):
        keys = [key for key in product(ids, DAYS) if rng.random() < 0.3]
        return [
            {"id": id, "run_date": day, **sample_fields(extracted_at=TIMES, **choices)}
            for id, day in keys
        ]

    def make_responses(feed, make_record, **choices):
        bodies = [
            body(feed, *(make_record(**sample_fields(**choices)) for _ in range(n % 6)))
            for n in range(30)
        ]
        bodies += [None, "{}", bodies[5][:40], body(feed, {"id": 1})]
        rows = [
            make_response(seq, rng.choice(TIMES), text)
            for seq, text in enumerate(bodies, start=-3)
        ]
        return rows + rng.choices(rows, k=8)

    string_ids = ["", "007", "A", "a", "é", "robot", "🚀", "\N{REPLACEMENT CHARACTER}"]
    numeric_ids = [-(2**63), -1, 0, *range(1, 14), 2**63 - 1]
    post_choices = {
        "title": TEXTS,
        "selftext": TEXTS,
        "score": COUNTS,
        "num_comments": COUNTS,
        "subreddit": ["", "x", "X"],
    }
    repo_choices = {
        "name": TEXTS[3:5],
        "full_name": NAMES,
        "description": TEXTS[:1],
        "language": ["", "Go"],
        "topics": TAGS,
    }
    coin_choices = {
        "name": TEXTS,
        "symbol": ["btc", "BTC", "e2", ""],
        "market_cap_rank": COUNTS,
        "market_cap": [0, 2**63 - 1],
    }
    repo_snapshots = make_snapshots(
        numeric_ids, stars=COUNTS, created_at=TIMES, **repo_choices
    )
    quality_log_choices = {
        "table_name": ["", "t", "T"],
        "metric_name": ["m", "n"],
        "metric_value": [0.0, -1.5, 1e9],
        "status": ["PASS", "WARNING", "FAIL", "FAIL", "fail"],
        "check_timestamp": TIMES,
    }
    csv_lines = [
        'a,,"x,""y""",1e-8,12.5,1.0,,,,2024-01-01T00:00:00Z',
        "a,b",
        ",,,,,,,,,",
        "a,NA,null,n/a,,,,,,",
    ]
    return write_inputs(
        folder,
        reddit_posts=make_snapshots(
            string_ids + [f"p{n}" for n in range(30)],
            author=["", "u", "[deleted]"],
            url=URLS,
            **post_choices,
        )
        + [
            {
                "id": f"new{n}",
                "run_date": jan(22 + n % 10),
                **sample_fields(url=URLS, **post_choices),
            }
            for n in range(40)
        ],
        github_repos=repo_snapshots,
        github_repos_previous=[*rng.choices(repo_snapshots, k=40), {}, {}, {"id": 0}],
        crypto_data=make_snapshots(
            string_ids,
            current_price=PRICES,
            price_change_24h=CHANGES,
            volume_24h=[2**63 - 1],
            **coin_choices,
        ),
        post_payloads=make_responses(POSTS, post_record, id=string_ids, **post_choices),
        repo_payloads=make_responses(
            REPOS, repo_record, id=numeric_ids, stargazers_count=COUNTS, **repo_choices
        ),
        coin_payloads=make_responses(
            COINS,
            coin_record,
            id=string_ids,
            current_price=[*map(float, PRICES), 4e-9],
            price_change_percentage_24h=[*map(float, CHANGES), 1000.00004, 1e6],
            **coin_choices,
        ),
        data_quality_metrics=[
            {"id": id, **sample_fields(**quality_log_choices)}
            for id in rng.sample(range(-200, 200), 150)
        ],
        staged_coin_lines=[
            {"line_id": id, **sample_fields(staged_at=TIMES, line=csv_lines)}
            for id in range(20)
        ],
        topic_keywords=[
            {
                "topic": topic,
                "feed": rng.choice(["posts", "repos", "coins"]),
                "keyword": keyword,
            }
            for topic, keyword in product(
                ["one", "One"], ["AI", "e l", "$b", " ", "🚀", "."]
            )
        ],
    )
