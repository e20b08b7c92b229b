import pytest
import zstandard

from shelfcast.llm.language import (
    _COMPRESSION_LEVEL,
    _COMPRESSION_PARAMS,
    identify_language,
    learn_dictionaries,
)
from tests.llm.prose import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.made_up import create_df

LABELLED_ROWS = [
    (language, generate_text(seed, 200, language))
    for language in SYLLABLES
    for seed in range(30)
]


def create_labelled_df(spark, rows):
    return create_df(spark, "lang string, text string", rows)


def collect_predictions(spark, dictionaries, rows):
    predictions = identify_language(
        documents(spark, rows, "lang", "score", "Rejected"), dictionaries
    ).collect()
    assert len(predictions) == len(rows)
    return {row.doc_id: (row.lang_pred, row.score, row.rejected) for row in predictions}


@pytest.fixture(scope="module")
def dictionaries(spark):
    return learn_dictionaries(
        create_labelled_df(
            spark, [*LABELLED_ROWS, (None, "unlabelled"), ("xx", None), ("yy", "123")]
        )
    )


def test_classifies_unseen_texts_regardless_of_case_or_prefix(spark, dictionaries):
    expected = {n: language for n, language in enumerate([*SYLLABLES] * 20)}
    rows = [
        (n, generate_text(f"unseen {n}", 25, language))
        for n, language in expected.items()
    ]
    rows += [
        (100, generate_text("loud", 50, "br").upper()),
        (101, f"{generate_text(1, 2000, 'br')} {generate_text(2, 200_000, 'ру')}"),
    ]
    predictions = collect_predictions(spark, dictionaries, rows)
    assert {n: language for n, (language, _, _) in predictions.items()} == expected | {
        100: "br",
        101: "ру",
    }
    assert all(
        0.1 < score < 1 and not rejected for _, score, rejected in predictions.values()
    )


def test_texts_without_letters_are_undetermined_and_unknown_languages_are_rejected(
    spark, dictionaries
):
    assert set(dictionaries) == set(SYLLABLES)
    predictions = collect_predictions(
        spark,
        dictionaries,
        [*EDGE_CASE_ROWS, (1, "12 + 34 = 46 €"), (2, "这是另一种语言的句子")],
    )
    assert {predictions[n] for n in (1, 9001, 9002, 9003)} == {("und", 0.0, True)}
    assert predictions[2] == predictions[9004] == ("br", 0.0, True)


def test_predictions_match_sequential_block_compression(spark, dictionaries):
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL, **_COMPRESSION_PARAMS
    )

    def get_compressed_size(text, content):
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        data = "".join(
            char for char in text.lower() if char.isalpha() or char == " "
        ).encode()
        total = 0
        while data:
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )
            data, total = data[1024:], total + len(compressor.compress(data[:1024]))
        return total

    rows = [
        (
            n,
            f"{generate_text(n, 20 * n + 1, 'br').title()}, 42! {generate_text(n, 150)}",
        )
        for n in range(15)
    ]
    predictions = collect_predictions(spark, dictionaries, rows)
    for doc_id, text in rows:
        (best_size, language), (second_size, _), _ = sorted(
            (get_compressed_size(text, content), language)
            for language, content in dictionaries.items()
        )
        margin = 1 - best_size / min(second_size, get_compressed_size(text, b""))
        assert predictions[doc_id] == (language, pytest.approx(margin), margin < 0.01)
    assert {language for language, _, _ in predictions.values()} == {"ka", "br"}


def test_tie_resolves_alphabetically_and_is_rejected(spark, dictionaries):
    identical_dictionaries = {"second": dictionaries["ka"], "first": dictionaries["ka"]}
    assert collect_predictions(
        spark, identical_dictionaries, [(1, generate_text("tie", 100))]
    ) == {1: ("first", 0.0, True)}


def test_dictionaries_are_bounded_and_invariant_to_duplicates_and_partitioning(spark):
    baseline = learn_dictionaries(
        create_labelled_df(spark, LABELLED_ROWS), excerpts=4, excerpt_chars=50
    )
    assert all(len(content.decode()) <= 4 * 51 for content in baseline.values())
    duplicated_df = create_labelled_df(
        spark, LABELLED_ROWS + LABELLED_ROWS[:1] * 500
    ).repartition(7)
    assert learn_dictionaries(duplicated_df, excerpts=4, excerpt_chars=50) == baseline
    with pytest.raises(ValueError, match="more than 2 values"):
        learn_dictionaries(duplicated_df, max_languages=2)


def test_empty_tables(spark, dictionaries):
    assert collect_predictions(spark, dictionaries, []) == {}
    assert collect_predictions(
        spark, learn_dictionaries(create_labelled_df(spark, [])), [(1, "words")]
    ) == {1: ("und", 0.0, True)}
