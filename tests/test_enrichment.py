"""Tests for keyword flagging, sentiment scoring and topic counts."""

import random
import re

import pytest

from tests.building import WORDS, create_table_df, jan, create_df
from tests.comparing import collect_sorted_tuples
from trendweave.feeds import COINS, POSTS, REPOS
from trendweave.operators.relevance import audit_keywords, flag
from trendweave.operators.sentiment import SentimentScorer
from trendweave.operators.substring_join import substring_join
from trendweave.operators.topics import topic_daily_counts
from trendweave.sources.lexicon import default_lexicon
from trendweave.tables import LEXICON


def enrich_texts(spark, enrich, texts):
    posts_df = create_df(spark, list(texts), title="string", selftext="string")
    return {
        (title, selftext): value
        for title, selftext, value in enrich(posts_df).collect()
    }


@pytest.fixture(scope="module")
def scorer(spark):
    return SentimentScorer.of(create_table_df(spark, LEXICON, WORDS))


def test_keywords_match_as_case_insensitive_substrings(spark):
    expected = {
        ("PyTorch is good", None): True,
        ("They said so", ""): True,
        ("about machine", "learning"): True,
        (None, "x" * 100_000 + "NLP"): True,
        ("deep learn\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}ng", None): False,
        ("neural networK", None): True,
        ("Machine-learning jobs", None): False,
        ("deep  learning", "deep\N{NO-BREAK SPACE}learning"): False,
        ("ＡＩ", None): False,
        ("a", "i"): False,
        (None, None): False,
    }
    assert enrich_texts(spark, lambda df: flag(df, POSTS), expected) == expected


def test_whole_word_matching_requires_boundaries_and_treats_keywords_as_literals(spark):
    expected = {
        ("they said", "ai2"): False,
        ("said_AI", None): True,
        ("éai", None): True,
        ("in C++ today", None): True,
        ("in ccc today", None): False,
    }
    assert (
        enrich_texts(
            spark, lambda df: flag(df, POSTS, ["AI", "c++"], whole_words=True), expected
        )
        == expected
    )


def test_flag_uses_feed_specific_keywords_and_columns(spark):
    repos_df = create_table_df(
        spark,
        REPOS.table,
        [{"id": 1, "name": "ai-tools", "topics": ["nlp"]}, {"id": 2, "name": "OpenCV"}],
    )
    coins_df = create_table_df(
        spark,
        COINS.table,
        [{"id": "chainx"}, {"id": "zed", "name": "Zed", "symbol": "ai"}],
    )
    assert collect_sorted_tuples(flag(repos_df, REPOS), "id", "ai_related") == [
        (1, False),
        (2, True),
    ]
    assert collect_sorted_tuples(flag(coins_df, COINS), "id", "ai_related") == [
        ("chainx", True),
        ("zed", False),
    ]


def test_audit_counts_each_row_once_per_keyword(spark):
    posts_df = create_table_df(
        spark,
        POSTS.table,
        [{"title": "said AI, ai"}, {"title": "paid nlp"}, {"title": "rain"}, {}],
    )
    counts = {
        keyword: (substring_count, whole_word_count)
        for _, keyword, substring_count, whole_word_count in audit_keywords(
            {POSTS: posts_df}
        ).collect()
    }
    assert counts == dict.fromkeys(POSTS.keywords, (0, 0)) | {
        "ai": (3, 1),
        "nlp": (1, 1),
        "*": (3, 2),
    }


def test_intensifiers_and_negations_apply_to_next_word(spark, scorer):
    expected = {
        ("good", None): 0.5,
        ("VERY good", None): 0.75,
        ("not good", None): -0.25,
        ("not very good", None): -0.375,
        ("isn't", "... very. Good!"): -0.375,
        ("very not good", None): -0.25,
        ("not very very good", None): 0.75,
        ("not so good", None): 0.5,
        ("very great", None): 1.0,
        ("not very great", None): -0.5625,
        ("good bad", None): 0.0,
        ("good oK", None): 0.25,
        ("'good' goods", None): 0.0,
        ("x " * 50_000, "good"): 0.5,
        ("", ""): 0.0,
        (None, None): 0.0,
    }
    assert enrich_texts(spark, scorer.score, expected) == expected


def reference_sentiment_score(text):
    lexicon = {entry["word"]: (entry["kind"], entry["weight"]) for entry in WORDS}
    entries = [(None, None)] * 2 + [
        lexicon.get(word, (None, None)) for word in re.findall("[a-z']+", text.lower())
    ]
    word_scores = []
    for second_previous, previous, (kind, weight) in zip(
        entries, entries[1:], entries[2:], strict=False
    ):
        if kind == "polarity":
            is_intensified = previous[0] == "intensifier"
            is_negated = (second_previous if is_intensified else previous)[
                0
            ] == "negation"
            word_scores.append(
                max(
                    -1,
                    min(
                        1,
                        weight
                        * (previous[1] if is_intensified else 1)
                        * (-0.5 if is_negated else 1),
                    ),
                )
            )
    return sum(word_scores) / len(word_scores) if word_scores else 0.0


def test_sentiment_scores_match_reference_on_random_texts(spark, scorer):
    rng = random.Random(1)
    fragments = [entry["word"] for entry in WORDS] + [" ", " ", ", ", "\n"] * 4
    fragments += [
        "Good",
        "the",
        "é",
        "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}",
        "🚀",
        "'",
        "7",
    ]
    titles = {"".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)}
    actual = enrich_texts(spark, scorer.score, [(title, None) for title in titles])
    assert actual == pytest.approx(
        {(title, None): reference_sentiment_score(title) for title in titles}
    )


def test_scorer_supports_custom_columns_with_null_or_empty_text(spark, scorer):
    repos_df = create_table_df(
        spark, REPOS.table, [{"name": "good", "description": ""}, {}]
    )
    assert collect_sorted_tuples(
        scorer.score(repos_df, ["description"]), "sentiment_score"
    ) == [(0.0,), (0.0,)]
    assert collect_sorted_tuples(
        scorer.score(repos_df, REPOS.text_columns), "sentiment_score"
    ) == [(0.0,), (0.5,)]


def test_empty_lexicon_produces_neutral_scores(spark):
    scorer = SentimentScorer.of(create_table_df(spark, LEXICON, []))
    assert enrich_texts(spark, scorer.score, [("good", None)]) == {("good", None): 0.0}


def test_default_lexicon_has_no_duplicate_words(spark):
    lexicon_df = default_lexicon(spark)
    scorer = SentimentScorer.of(lexicon_df)
    assert lexicon_df.count() == lexicon_df.select("word").distinct().count()
    assert enrich_texts(spark, scorer.score, [("not very good", "")]) == {
        ("not very good", ""): -0.375
    }


def test_scorer_rejects_lexicon_exceeding_broadcast_limit(spark):
    with pytest.raises(ValueError, match="at most 100"):
        SentimentScorer.of(create_table_df(spark, LEXICON, WORDS), max_bytes=100)


def test_scorer_skips_rows_not_matching_predicate(spark, scorer):
    posts_df = create_table_df(
        spark,
        POSTS.table,
        [
            {"title": "good", "ai_related": ai_related}
            for ai_related in (True, False, None)
        ],
    )
    assert collect_sorted_tuples(
        scorer.score(posts_df, only=posts_df.ai_related), "sentiment_score"
    ) == [(None,), (None,), (0.5,)]


@pytest.mark.parametrize(
    ("count", "max_broadcast_bytes"),
    [(300, 2**20), (120_000, 0)],
    ids=["broadcast", "shuffled"],
)
def test_substring_join_matches_brute_force_search(spark, count, max_broadcast_bytes):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdeé 🚀", k=length)) for length in range(70)]
    keywords = {
        text[start:stop]
        for text in texts[::5]
        for start in (0, 1, 9)
        for stop in (None, -1, 11)
    }
    while len(keywords) < count:
        keywords.add("".join(rng.choices("abcdeé ", k=rng.randint(1, 8))))
    joined_df = substring_join(
        create_df(spark, list(enumerate(texts)), id="int", text="string"),
        create_df(
            spark,
            [(keyword, keyword) for keyword in keywords],
            keyword="string",
            found="string",
        ),
        on=[],
        max_broadcast_bytes=max_broadcast_bytes,
    )
    substrings = {
        (text_id, text[start:stop])
        for text_id, text in enumerate(texts)
        for stop in range(71)
        for start in range(stop + 1)
    }
    assert set(collect_sorted_tuples(joined_df)) == {
        (text_id, substring)
        for text_id, substring in substrings
        if substring in keywords
    }


def test_topic_counts_include_each_row_once_and_zero_fill_loaded_dates(spark):
    keywords_df = create_df(
        spark,
        [
            ("games", "posts", "Shader"),
            ("games", "posts", "shader"),
            ("games", "posts", "c++ (engine)"),
            ("games", "coins", "quest"),
            ("shade", "posts", "shade"),
            ("shade", "posts", "é\n🚀"),
            ("all", "coins", ""),
            ("nothing", "other feed", "shader"),
        ],
        topic="string",
        feed="string",
        keyword="string",
    )
    post_rows = [
        {
            "id": "a",
            "run_date": jan(1),
            "title": "SHADER shader",
            "selftext": "C++ (engine)",
        },
        {"id": "b", "run_date": jan(1), "title": "cc engine quest"},
        {"id": "c", "run_date": jan(1), "selftext": "CAFÉ\n🚀"},
    ]
    snapshots = {
        POSTS: create_table_df(spark, POSTS.table, post_rows),
        REPOS: create_table_df(
            spark, REPOS.table, [{"id": 1, "run_date": jan(3), "name": "shader"}]
        ),
        COINS: create_table_df(
            spark, COINS.table, [{"id": "x-quest", "run_date": jan(1)}]
        ),
    }
    first_day_counts = {
        "all": (0, 0, 1),
        "games": (1, 0, 1),
        "nothing": (0, 0, 0),
        "shade": (2, 0, 0),
    }
    assert collect_sorted_tuples(topic_daily_counts(snapshots, keywords_df)) == [
        row
        for topic, counts in first_day_counts.items()
        for row in ((topic, jan(1), *counts), (topic, jan(3), 0, 0, 0))
    ]
