"""Tests for the ML models, using synthetic data with known structure and a hand-labelled holdout set."""

import json
import random
from collections import Counter
from datetime import date
from itertools import accumulate

import numpy as np
import pytest

from tests.building import create_table_df, jan, create_df
from tests.comparing import collect_dicts, run_sql, collect_sorted_tuples
from trendweave.feeds import POSTS
from trendweave.learning import classifier, themes
from trendweave.learning.regression import fit_least_squares
from trendweave.queries import models
from trendweave.tables import POST_LABELS


def area_under_roc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def balanced_accuracy(predictions, labels):
    predictions, labels = np.array(predictions), np.array(labels)
    return np.mean([(predictions[labels == label] == label).mean() for label in (0, 1)])


def held_out(spark, folder, query, prediction_col, label_col):
    """Return the predictions and ground-truth labels for all labelled posts in the holdout set."""
    first_seen = run_sql(
        "SELECT id, min(run_date) AS day FROM reddit_posts GROUP BY id", folder
    )
    labels = {
        row["id"]: row[label_col]
        for row in run_sql("SELECT * FROM post_labels", folder)
    }
    scored_rows = collect_dicts(query(spark, str(folder)))
    assert sorted((row["id"], row["held_out"]) for row in scored_rows) == sorted(
        (row["id"], row["day"] >= date(2024, 1, 17)) for row in first_seen
    )
    holdout_rows = [
        row
        for row in scored_rows
        if row["held_out"] and labels.get(row["id"]) is not None
    ]
    return [row[prediction_col] for row in holdout_rows], [
        labels[row["id"]] for row in holdout_rows
    ]


@pytest.mark.parametrize(("size", "least"), [("sf0.01", 0.72), ("sf0.1", 0.8)])
def test_relevance_model_meets_balanced_accuracy_threshold(
    spark, data_root, size, least
):
    predictions_and_labels = held_out(
        spark, data_root / size, models.learn_post_relevance, "predicted", "relevant"
    )
    assert balanced_accuracy(*predictions_and_labels) >= least


@pytest.mark.parametrize(("size", "least"), [("sf0.01", 0.62), ("sf0.1", 0.75)])
def test_sentiment_model_meets_auc_threshold(spark, data_root, size, least):
    scores_and_labels = held_out(
        spark, data_root / size, models.learn_post_sentiment, "polarity", "favorable"
    )
    assert area_under_roc(*scores_and_labels) >= least


def train_and_score_examples(spark, folder, examples):
    """Train the classifier on ``(day, title, label)`` examples and return their log-odds in input order."""
    posts = [
        {"id": str(n), "run_date": jan(day), "title": title}
        for n, (day, title, _) in enumerate(examples)
    ]
    labels = [
        {"id": str(n), "favorable": label} for n, (*_, label) in enumerate(examples)
    ] + [{"id": "no such post"}]
    scored_df = classifier.train_and_score(
        create_table_df(spark, POSTS.table, posts),
        create_table_df(spark, POST_LABELS, labels),
        "favorable",
        jan(5),
        str(folder),
    )
    return [
        log_odds
        for _, log_odds in sorted(
            (int(id), log_odds)
            for id, log_odds in collect_sorted_tuples(scored_df, "id", "log_odds")
        )
    ]


def test_classifier_learns_negation_without_holdout_label_leakage(spark, tmp_path):
    train_examples = [
        (1, "so good", 1),
        (1, "not good", 0),
        (1, "so bad", 0),
        (1, "not bad", 1),
        (1, "so bad", None),
    ] * 4
    holdout_titles = ["Not bad!", "not, BAD", "not good", "unheard of", None]
    scores, flipped_label_scores = (
        train_and_score_examples(
            spark,
            tmp_path / name,
            train_examples + list(zip([5] * 5, holdout_titles, labels, strict=True)),
        )[-5:]
        for name, labels in {
            "truthful": [1, 1, 0, 1, 0],
            "flipped": [0, 0, 1, 0, 1],
        }.items()
    )
    assert scores == flipped_label_scores
    assert scores[0] == scores[1] > 0 > scores[2]
    assert scores[3:] == [0, 0]

    (report_path,) = (tmp_path / "truthful" / "quality").glob("*.json")
    auc = area_under_roc(scores, [1, 1, 0, 1, 0])
    expected = {"labelled_posts": 5, "balanced_accuracy": 0.75, "area_under_roc": auc}
    assert json.loads(report_path.read_text()) == pytest.approx(expected)


@pytest.mark.parametrize("label", [0, 1, None])
def test_log_odds_are_zero_when_training_data_lacks_a_class(spark, tmp_path, label):
    assert (
        train_and_score_examples(spark, tmp_path, [(1, "so good", label)] * 4)
        == [0] * 4
    )


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(12)
    x = rng.normal(size=(300, 3)) @ rng.normal(size=(3, 3)) + [0, 1000, -5]
    y = x @ [2, -1, 0.5] + 7 + rng.normal(size=300)
    design_matrix = np.column_stack([np.ones(300), x])
    coefficients, (residual_sum_of_squares,), *_ = np.linalg.lstsq(design_matrix, y)

    df = create_df(
        spark, np.column_stack([x, y]).tolist(), **dict.fromkeys("abcy", "double")
    )
    fit_rows = collect_dicts(fit_least_squares(df, ["a", "b", "c"], "y"))
    assert [row["term"] for row in fit_rows] == ["intercept", "a", "b", "c"]
    assert [row["coefficient"] for row in fit_rows] == pytest.approx(coefficients)
    assert (fit_rows[0]["row_count"], fit_rows[0]["r_squared"]) == (
        300,
        pytest.approx(1 - residual_sum_of_squares / 300 / y.var()),
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(n, 0.1 * n + 0.3, n * n) for n in range(9)],
        [(n, 0.7, n * n) for n in range(9)],
        [(n, n * n, 0.1) for n in range(9)],
        [(1, 2, 3), (2, 1, 5)],
        [],
    ],
    ids=["collinear", "constant term", "constant target", "too few rows", "no rows"],
)
def test_degenerate_fit_returns_null_coefficients(spark, rows):
    fit_df = fit_least_squares(
        create_df(spark, rows, a="double", b="double", y="double"), ["a", "b"], "y"
    )
    assert collect_sorted_tuples(fit_df) == [
        (term, None, len(rows), None) for term in ("a", "b", "intercept")
    ]


def test_recovers_synthetic_themes_despite_noise_words(spark):
    rng = random.Random(13)
    keywords_by_topic = {
        "robots": "servo gripper lidar drone actuator".split(),
        "games": "shader sprite arcade joystick quest".split(),
        "energy": "solar battery turbine inverter grid".split(),
    }
    noise_words = [f"word{a}{b}" for a in "abcdef" for b in "abcdef"]
    posts = [
        {"id": id, "run_date": jan(1), "ai_related": id == "blank"}
        for id in ("blank", "unflagged")
    ]
    for n in range(600):
        topic = rng.choice(list(keywords_by_topic))
        words = rng.sample(keywords_by_topic[topic], 3) + rng.choices(
            noise_words, k=rng.randrange(25)
        )
        day = jan(1 + n % 14)
        posts.append(
            {
                "id": f"{topic} {n}",
                "run_date": day,
                "title": " ".join(words),
                "ai_related": True,
            }
        )
    posts_df = create_table_df(spark, POSTS.table, posts)

    assignments_df = themes.assign_themes(posts_df, themes=4)
    theme_topic_counts = Counter(
        (theme, id.split()[0])
        for id, theme in collect_sorted_tuples(assignments_df, "id", "theme")
    )
    assert theme_topic_counts.pop((themes.NO_THEME, "blank")) == 1
    majority_count = sum(
        max(theme_topic_counts[theme, topic] for topic in keywords_by_topic)
        for theme in range(1, 5)
    )
    assert majority_count >= 0.95 * 600

    shares = collect_dicts(themes.weekly_theme_shares(posts_df, themes=4, terms=2))
    assert sum(row["post_count"] for row in shares) == 601
    assert [
        sum(row["share"] for row in shares if row["week"] == jan(day)) for day in (1, 8)
    ] == pytest.approx([1, 1])
    top_terms = {term for row in shares for term in row["top_terms"]}
    assert all(top_terms.intersection(words) for words in keywords_by_topic.values())


def test_recovers_rare_theme_and_its_top_terms_in_large_corpus(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("bcdfghklmnprstvz", k=6)) for _ in range(5_000)]
    common_topics = [vocabulary[-20 * n - 20 :][:20] for n in range(8)]
    zipf_cum_weights = list(accumulate(1 / n for n in range(1, 5_001)))
    rare_topic = "qubit cryostat entangle photon decohere annealer".split()
    posts = [(jan(1 + n % 21), rng.choice(common_topics)) for n in range(30_000)] + [
        (jan(22), rare_topic)
    ] * 200
    titles = [
        rng.sample(topic, 3)
        + rng.choices(vocabulary, cum_weights=zipf_cum_weights, k=10)
        for _, topic in posts
    ]
    rows = [
        {"id": str(n), "run_date": day, "title": " ".join(title), "ai_related": True}
        for n, ((day, _), title) in enumerate(zip(posts, titles, strict=True))
    ]
    shares = collect_dicts(
        themes.weekly_theme_shares(create_table_df(spark, POSTS.table, rows))
    )
    latest_top_theme = max(
        (row for row in shares if row["week"] == jan(22)), key=lambda row: row["share"]
    )
    assert latest_top_theme["share"] > 0.95 and sorted(
        latest_top_theme["top_terms"]
    ) == sorted(rare_topic)
    assert (
        sum(
            row["post_count"]
            for row in shares
            if row["theme"] == latest_top_theme["theme"]
        )
        < 220
    )
