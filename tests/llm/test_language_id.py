import random
import re

import pyarrow as pa
import pytest

from tests.llm.making import SYLLABLES, documents, create_test_df, prose
from trendweave.llm.language_id import LanguageIdentifier, _create_compressor

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(0)
    rows = [
        (prose(rng, 80, language), language)
        for language in ["bb"] * 400 + [*SYLLABLES] * 40
    ]
    rows += [(None, "xx"), ("123", "xx"), (prose(rng, 50), None), *[rows[0]] * 200]
    return LanguageIdentifier.fit(
        create_test_df(
            spark, [(n, *row) for n, row in enumerate(rows)], LABELLED_SCHEMA
        ),
        sample_size=40,
    )


def verdicts(spark, identifier, texts):
    return [
        row[0]
        for row in documents(spark, texts).select(identifier.identify("text")).collect()
    ]


def test_identifies_unseen_texts_regardless_of_case_and_punctuation(spark, identifier):
    rng = random.Random(1)
    languages = [*SYLLABLES] * 50
    texts = [prose(rng, rng.randint(15, 300), language) for language in languages]
    results = verdicts(
        spark,
        identifier,
        texts + [text.upper().replace(" ", "!! | ") for text in texts],
    )
    assert list(identifier.dictionaries) == ["bb", "aa", "cc"]
    assert [result.language for result in results] == languages * 2
    assert all(0.5 < result.score <= 1 and not result.rejected for result in results)


def test_scores_full_text_and_rejects_evenly_mixed_languages(spark, identifier):
    rng = random.Random(2)
    long_text = prose(rng, 3_000, "aa") + " " + prose(rng, 700_000, "cc")
    mixed_texts = [
        prose(rng, n_words, "aa") + " " + prose(rng, 200 - n_words, "bb")
        for n_words in range(0, 201, 2)
    ]
    long_result, *mixed_results = verdicts(spark, identifier, [long_text, *mixed_texts])
    assert long_result.language == "cc"
    assert any(result.rejected for result in mixed_results) and not any(
        result.rejected for result in mixed_results[:20] + mixed_results[-20:]
    )


def test_verdicts_match_per_window_compression_reference(identifier):
    rng, padding = random.Random(3), bytes(32)
    texts = [
        f"{prose(rng, n, 'aa').upper()}, {prose(rng, rng.randint(1, 2_000), 'cc')}"
        for n in range(1, 2_000, 99)
    ]
    compressors = {
        language: _create_compressor(dictionary)
        for language, dictionary in identifier.dictionaries.items()
    }
    for text, verdict in zip(
        texts, identifier.verdicts(pa.array(texts)).to_pylist(), strict=True
    ):
        normalised = "".join(
            f" {word}" for word in re.findall(r"\w+", text.lower())
        ).encode()
        windows = [
            normalised[start : start + 4_096] + padding
            for start in range(0, len(normalised), 4_096)
        ]
        sizes = {
            language: sum(
                max(
                    1,
                    len(compressor.compress(window))
                    - len(compressor.compress(padding)),
                )
                for window in windows
            )
            for language, compressor in compressors.items()
        }
        best, second_best, _ = sorted(sizes.values())
        assert (verdict["language"], verdict["margin"]) == (
            min(sizes, key=sizes.get),
            pytest.approx(1 - best / second_best),
        )


def test_fit_builds_dictionaries_from_full_text(spark):
    filler = "same " * 3_000
    rows = [
        (1, f"Alpha {filler} beta, beta {filler} gamma", "aa"),
        (2, f"{filler} délta", "bb"),
        (3, "same", "cc"),
    ]
    df = create_test_df(spark, rows, LABELLED_SCHEMA)
    expected = {
        "aa": b" alpha gamma beta same",
        "bb": " délta same".encode(),
        "cc": b" same",
    }
    assert LanguageIdentifier.fit(df).dictionaries == expected
    assert (
        LanguageIdentifier.fit(df, dictionary_bytes=7).dictionaries["aa"] == b"ta same"
    )


def test_texts_without_letters_are_undetermined(spark, identifier):
    assert (
        verdicts(spark, identifier, [None, "", " \n", "12 ½ -- €"])
        == [("und", 0, 0, True)] * 4
    )
    assert verdicts(spark, identifier, ["語"])[0].language in SYLLABLES


def test_tie_resolves_to_first_language_and_is_rejected(spark):
    tied_identifier = LanguageIdentifier(
        {"zz": b" one two three", "aa": b" one two three"}
    )
    assert verdicts(spark, tied_identifier, ["one two"]) == [("zz", 0.5, 0, True)]
    assert verdicts(spark, LanguageIdentifier({"zz": b""}), ["one two"]) == [
        ("zz", 1, 1, False)
    ]


def test_handles_empty_input_and_empty_training_data(spark, identifier):
    assert verdicts(spark, identifier, []) == []
    assert verdicts(
        spark,
        LanguageIdentifier.fit(create_test_df(spark, [], LABELLED_SCHEMA)),
        ["text"],
    ) == [("und", 0, 0, True)]


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1"):
        LanguageIdentifier.fit(
            create_test_df(spark, [(1, "a", "aa"), (None, "b", "bb")], LABELLED_SCHEMA),
            max_languages=1,
        )
